-- All-time total per market and title with its latest title, NULL when untitled (DuckDB).
WITH latest AS (
  SELECT movie_id, title FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY crawled_date DESC,
           title ASC NULLS LAST, url ASC NULLS LAST, director ASC NULLS LAST) AS rn
    FROM movies_lake WHERE movie_id IS NOT NULL) WHERE rn = 1),
t AS (SELECT market, id,
             CAST(sum(CASE WHEN regexp_full_match(replace(revenue, ',', ''), '[0-9]+')
                           THEN TRY_CAST(replace(revenue, ',', '') AS BIGINT) END) AS BIGINT) AS total_revenue
      FROM (SELECT DISTINCT * FROM revenue_lake) GROUP BY market, id)
SELECT t.market, t.id, l.title, t.total_revenue FROM t LEFT JOIN latest l ON l.movie_id = t.id
