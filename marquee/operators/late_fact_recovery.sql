-- Source facts on or before the lake's mark whose key the lake lacks (DuckDB).
SELECT s.rank, s.revenue, s.crawled_date, s.id, s.market,
       CAST(year(s.crawled_date) AS INTEGER) AS year, CAST(month(s.crawled_date) AS INTEGER) AS month,
       CAST(day(s.crawled_date) AS INTEGER) AS day
FROM movie_revenue s
WHERE s.crawled_date <= (SELECT max(crawled_date) FROM revenue_lake)
  AND NOT EXISTS (SELECT 1 FROM revenue_lake l
                  WHERE l.crawled_date = s.crawled_date AND l.id = s.id AND l.market = s.market)
