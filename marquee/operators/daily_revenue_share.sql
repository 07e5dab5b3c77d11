-- Each fact's share of its chart's known gross (DuckDB).
WITH f AS (SELECT market, crawled_date, id, CASE WHEN regexp_full_match(replace(revenue, ',', ''), '[0-9]+') THEN TRY_CAST(replace(revenue, ',', '') AS BIGINT) END AS amount FROM movie_revenue)
SELECT market, crawled_date, id, amount,
       CASE WHEN sum(amount) OVER (PARTITION BY market, crawled_date) <> 0
            THEN amount / sum(amount) OVER (PARTITION BY market, crawled_date) END AS share
FROM f
