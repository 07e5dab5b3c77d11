-- Per director and market: titles, gross and chart days (DuckDB).
SELECT m.director, f.market, count(DISTINCT f.id) AS titles,
       CAST(sum(CASE WHEN regexp_full_match(replace(revenue, ',', ''), '[0-9]+') THEN TRY_CAST(replace(revenue, ',', '') AS BIGINT) END) AS BIGINT) AS gross, count(*) AS chart_days
FROM movie_revenue f JOIN (SELECT DISTINCT movie_id, director FROM movies) m ON m.movie_id = f.id
WHERE m.director IS NOT NULL GROUP BY m.director, f.market
