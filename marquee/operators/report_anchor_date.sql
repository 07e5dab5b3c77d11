-- The report anchor (latest titled fact date) and the first date of its window (DuckDB).
SELECT max(crawled_date) AS anchor, CAST(max(crawled_date) - 7 AS DATE) AS cutoff
FROM revenue_lake WHERE id IN (SELECT movie_id FROM movies_lake)
