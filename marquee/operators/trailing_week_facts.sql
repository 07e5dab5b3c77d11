-- Titled lake facts in the eight days ending at the anchor (DuckDB).
WITH f AS (SELECT DISTINCT * FROM revenue_lake WHERE id IN (SELECT movie_id FROM movies_lake)),
a AS (SELECT max(crawled_date) AS a FROM f)
SELECT market, id, crawled_date, rank,
       CASE WHEN regexp_full_match(replace(revenue, ',', ''), '[0-9]+')
            THEN TRY_CAST(replace(revenue, ',', '') AS BIGINT) END AS amount
FROM f CROSS JOIN a WHERE crawled_date BETWEEN a.a - 7 AND a.a
