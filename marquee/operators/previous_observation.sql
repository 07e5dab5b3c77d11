-- Each distinct lake fact with the date and rank of the previous appearance (DuckDB).
WITH f AS (SELECT market, id, crawled_date, min(rank) AS rank FROM revenue_lake GROUP BY market, id, crawled_date)
SELECT market, id, crawled_date, rank,
       lag(crawled_date) OVER w AS previous_date, lag(rank) OVER w AS previous_rank
FROM f WINDOW w AS (PARTITION BY market, id ORDER BY crawled_date)
