-- All-time gross and chart days per market and title over the de-duplicated lake (DuckDB).
WITH f AS (SELECT DISTINCT * FROM revenue_lake)
SELECT market, id,
       CAST(sum(CASE WHEN regexp_full_match(replace(revenue, ',', ''), '[0-9]+')
                     THEN TRY_CAST(replace(revenue, ',', '') AS BIGINT) END) AS BIGINT) AS total_revenue,
       count(DISTINCT crawled_date) AS days
FROM f GROUP BY market, id
