-- Versions of each movie in the movies lake (DuckDB).
SELECT movie_id, count(*) AS rows,
       count(DISTINCT (title, url, director, crawled_date)) AS versions,
       min(crawled_date) AS first_date, max(crawled_date) AS last_date,
       count(DISTINCT (title, url, director)) AS attribute_sets
FROM movies_lake GROUP BY movie_id
