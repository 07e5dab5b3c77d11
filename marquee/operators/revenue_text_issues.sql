-- Per market: why stored gross texts do or do not parse (DuckDB).
SELECT market, count(*) AS facts,
       count(*) FILTER (WHERE revenue IS NULL) AS null_text,
       count(*) FILTER (WHERE revenue = '') AS empty_text,
       count(*) FILTER (WHERE regexp_matches(revenue, '^[^0-9,]')) AS currency_sign,
       count(*) FILTER (WHERE TRY_CAST(replace(revenue, ',', '') AS BIGINT) > 2147483647
                          AND regexp_full_match(replace(revenue, ',', ''), '[0-9]+')) AS over_32_bits,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(replace(revenue, ',', ''), '[0-9]+')
                                           AND TRY_CAST(replace(revenue, ',', '') AS BIGINT) IS NOT NULL, false)) AS unreadable
FROM movie_revenue GROUP BY market
