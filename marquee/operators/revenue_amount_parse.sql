-- Every fact with its gross text parsed to a 64-bit amount (DuckDB).
SELECT crawled_date, id, market, CASE WHEN regexp_full_match(replace(revenue, ',', ''), '[0-9]+') THEN TRY_CAST(replace(revenue, ',', '') AS BIGINT) END AS amount FROM movie_revenue
