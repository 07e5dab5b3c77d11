-- Previous rank minus rank on each market and title's latest date, 0 if missing (DuckDB).
WITH f AS (SELECT market, id, crawled_date, min(rank) AS rank FROM revenue_lake GROUP BY market, id, crawled_date),
m AS (SELECT market, id, crawled_date,
             lag(rank) OVER (PARTITION BY market, id ORDER BY crawled_date) - rank AS ch,
             row_number() OVER (PARTITION BY market, id ORDER BY crawled_date DESC) AS rn FROM f)
SELECT market, id, CAST(coalesce(ch, 0) AS INTEGER) AS rank_change FROM m WHERE rn = 1
