-- Per market and title: run dates, days, best rank, gross and gap days (DuckDB).
WITH f AS (SELECT *, CASE WHEN regexp_full_match(replace(revenue, ',', ''), '[0-9]+') THEN TRY_CAST(replace(revenue, ',', '') AS BIGINT) END AS amount FROM movie_revenue)
SELECT market, id, min(crawled_date) AS first_date, max(crawled_date) AS last_date,
       count(*) AS days, min(rank) AS best_rank, CAST(sum(amount) AS BIGINT) AS gross,
       CAST(date_diff('day', min(crawled_date), max(crawled_date)) + 1
            - count(DISTINCT crawled_date) AS BIGINT) AS gap_days
FROM f GROUP BY market, id
