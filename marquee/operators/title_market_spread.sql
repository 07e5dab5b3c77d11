-- Per title: markets, first chart day, facts, number-one days and share of all rows (DuckDB).
SELECT id, count(DISTINCT market) AS markets, min(crawled_date) AS first_date, count(*) AS facts,
       count(*) FILTER (WHERE rank = 1) AS number_ones,
       count(*) / (SELECT count(*) FROM movie_revenue) AS share_of_rows
FROM movie_revenue GROUP BY id
