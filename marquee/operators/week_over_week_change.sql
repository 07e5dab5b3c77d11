-- Last seven days' gross against the seven before, per market and title (DuckDB).
WITH e AS (SELECT max(crawled_date) AS e FROM movie_revenue),
f AS (SELECT market, id, crawled_date, CASE WHEN regexp_full_match(replace(revenue, ',', ''), '[0-9]+') THEN TRY_CAST(replace(revenue, ',', '') AS BIGINT) END AS amount FROM movie_revenue, e
      WHERE crawled_date BETWEEN e.e - 13 AND e.e),
s AS (SELECT market, id,
             CAST(sum(amount) FILTER (WHERE crawled_date >= (SELECT e FROM e) - 6) AS BIGINT) AS this_week,
             CAST(sum(amount) FILTER (WHERE crawled_date <= (SELECT e FROM e) - 7) AS BIGINT) AS last_week
      FROM f GROUP BY market, id)
SELECT market, id, this_week, last_week,
       CASE WHEN last_week <> 0 THEN this_week / last_week - 1 END AS change
FROM s
