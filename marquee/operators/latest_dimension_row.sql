-- Each movie's latest version in the movies lake (DuckDB).
SELECT title, movie_id, url, director, crawled_date FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY crawled_date DESC,
         title ASC NULLS LAST, url ASC NULLS LAST, director ASC NULLS LAST) AS rn
  FROM movies_lake WHERE movie_id IS NOT NULL) WHERE rn = 1
