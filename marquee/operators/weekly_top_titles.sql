-- Top three titles by summed gross per market and Monday-to-Sunday week (DuckDB).
WITH w AS (
  SELECT market, CAST(date_trunc('week', crawled_date) AS DATE) AS week_start, id,
         CAST(sum(CASE WHEN regexp_full_match(replace(revenue, ',', ''), '[0-9]+') THEN TRY_CAST(replace(revenue, ',', '') AS BIGINT) END) AS BIGINT) AS week_gross
  FROM movie_revenue GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY market, week_start ORDER BY week_gross DESC, id) AS place
      FROM w WHERE week_gross IS NOT NULL)
SELECT market, week_start, CAST(place AS INTEGER) AS place, id, week_gross FROM r WHERE place <= 3
