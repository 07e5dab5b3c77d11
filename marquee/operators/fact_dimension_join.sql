-- Distinct lake facts with the latest title and director of their movie (DuckDB).
WITH latest AS (
  SELECT movie_id, title, director FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY crawled_date DESC,
           title ASC NULLS LAST, url ASC NULLS LAST, director ASC NULLS LAST) AS rn
    FROM movies_lake WHERE movie_id IS NOT NULL) WHERE rn = 1)
SELECT f.market, f.id, f.crawled_date, f.rank, f.revenue, l.title, l.director
FROM (SELECT DISTINCT * FROM revenue_lake) f JOIN latest l ON l.movie_id = f.id
