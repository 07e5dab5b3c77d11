-- The movies lake as read back from CSV: empty title or director become NULL (DuckDB).
SELECT nullif(title, '') AS title, nullif(movie_id, '') AS movie_id, nullif(url, '') AS url,
       nullif(director, '') AS director, crawled_date, year, month, day
FROM movies_lake
