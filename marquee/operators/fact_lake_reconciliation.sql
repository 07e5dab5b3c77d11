-- Day-by-day comparison of movie_revenue with revenue_lake up to the lake's mark (DuckDB).
WITH m AS (SELECT max(crawled_date) AS m FROM revenue_lake),
dates AS (SELECT crawled_date FROM movie_revenue UNION SELECT crawled_date FROM revenue_lake),
src AS (SELECT crawled_date, count(*) AS n FROM movie_revenue GROUP BY 1),
lk AS (SELECT crawled_date, count(*) AS n, count(*) - count(DISTINCT (rank, revenue, id, market, year, month, day)) AS rep
       FROM revenue_lake GROUP BY 1),
miss AS (SELECT s.crawled_date, count(*) AS n FROM movie_revenue s
         WHERE NOT EXISTS (SELECT 1 FROM revenue_lake l WHERE l.crawled_date = s.crawled_date AND l.id = s.id AND l.market = s.market)
         GROUP BY 1),
diff AS (SELECT s.crawled_date, count(*) AS n FROM movie_revenue s
         WHERE EXISTS (SELECT 1 FROM revenue_lake l WHERE l.crawled_date = s.crawled_date AND l.id = s.id AND l.market = s.market
                       AND (l.rank IS DISTINCT FROM s.rank OR l.revenue IS DISTINCT FROM s.revenue))
         GROUP BY 1)
SELECT d.crawled_date, coalesce(src.n, 0) AS source_rows, coalesce(lk.n, 0) AS lake_rows,
       coalesce(miss.n, 0) AS missing, CAST(coalesce(lk.rep, 0) AS BIGINT) AS repeated, coalesce(diff.n, 0) AS differing
FROM dates d LEFT JOIN src USING (crawled_date) LEFT JOIN lk USING (crawled_date)
LEFT JOIN miss USING (crawled_date) LEFT JOIN diff USING (crawled_date)
WHERE d.crawled_date <= (SELECT m FROM m)
