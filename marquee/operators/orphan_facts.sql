-- Titles with facts but no dimension row (DuckDB).
SELECT id, count(*) AS facts, count(DISTINCT market) AS markets,
       min(crawled_date) AS first_date, max(crawled_date) AS last_date
FROM movie_revenue WHERE id NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL)
GROUP BY id
