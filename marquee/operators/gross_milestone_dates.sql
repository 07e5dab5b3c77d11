-- First chart day each market and title's running gross reached one million (DuckDB).
WITH f AS (SELECT market, id, crawled_date, coalesce(CASE WHEN regexp_full_match(replace(revenue, ',', ''), '[0-9]+') THEN TRY_CAST(replace(revenue, ',', '') AS BIGINT) END, 0) AS amount FROM movie_revenue),
r AS (SELECT market, id, crawled_date,
             sum(amount) OVER (PARTITION BY market, id ORDER BY crawled_date) AS running,
             count(*) OVER (PARTITION BY market, id ORDER BY crawled_date) AS n FROM f)
SELECT market, id, min(crawled_date) AS reached_on,
       arg_min(n, crawled_date) AS days_to_reach, CAST(arg_min(running, crawled_date) AS BIGINT) AS gross_then
FROM r WHERE running >= 1000000 GROUP BY market, id
