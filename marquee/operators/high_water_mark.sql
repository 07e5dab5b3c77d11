-- Greatest copied date and row count of each lake table (DuckDB).
SELECT 'revenue_lake' AS lake, max(crawled_date) AS mark, count(*) AS rows FROM revenue_lake
UNION ALL
SELECT 'movies_lake' AS lake, max(crawled_date) AS mark, count(*) AS rows FROM movies_lake
