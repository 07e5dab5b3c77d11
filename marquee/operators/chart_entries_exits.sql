-- Titles entering, leaving and staying against the market's previous chart day (DuckDB).
WITH days AS (
  SELECT market, crawled_date,
         lag(crawled_date) OVER (PARTITION BY market ORDER BY crawled_date) AS previous_date
  FROM (SELECT DISTINCT market, crawled_date FROM movie_revenue)),
ids AS (SELECT DISTINCT market, crawled_date, id FROM movie_revenue)
SELECT d.market, d.crawled_date, d.previous_date,
       (SELECT count(*) FROM ids c WHERE c.market = d.market AND c.crawled_date = d.crawled_date
          AND c.id NOT IN (SELECT id FROM ids p WHERE p.market = d.market AND p.crawled_date = d.previous_date)) AS entries,
       (SELECT count(*) FROM ids p WHERE p.market = d.market AND p.crawled_date = d.previous_date
          AND p.id NOT IN (SELECT id FROM ids c WHERE c.market = d.market AND c.crawled_date = d.crawled_date)) AS exits,
       (SELECT count(*) FROM ids c WHERE c.market = d.market AND c.crawled_date = d.crawled_date
          AND c.id IN (SELECT id FROM ids p WHERE p.market = d.market AND p.crawled_date = d.previous_date)) AS stayed
FROM days d WHERE d.previous_date IS NOT NULL
