-- Per chart: titles, gross, unreadable amounts and the number-one id (DuckDB).
WITH f AS (SELECT *, CASE WHEN regexp_full_match(replace(revenue, ',', ''), '[0-9]+') THEN TRY_CAST(replace(revenue, ',', '') AS BIGINT) END AS amount FROM movie_revenue)
SELECT market, crawled_date, count(*) AS titles, CAST(sum(amount) AS BIGINT) AS gross,
       count(*) FILTER (WHERE amount IS NULL) AS unreadable,
       min(id) FILTER (WHERE rank = 1) AS top_id
FROM f GROUP BY market, crawled_date
