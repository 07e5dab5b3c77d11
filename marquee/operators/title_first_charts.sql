-- Per title and market: first chart day and its lag behind the title's first chart day anywhere (DuckDB).
WITH m AS (SELECT id, market, min(crawled_date) AS first_date FROM movie_revenue GROUP BY id, market)
SELECT id, market, first_date,
       CAST(first_date - min(first_date) OVER (PARTITION BY id) AS INTEGER) AS days_after_first_market
FROM m
