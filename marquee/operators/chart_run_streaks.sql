-- Runs of consecutive chart days per market and title (DuckDB).
WITH d AS (SELECT DISTINCT market, id, crawled_date FROM movie_revenue),
i AS (SELECT market, id, crawled_date,
             crawled_date - CAST(row_number() OVER (PARTITION BY market, id ORDER BY crawled_date) AS INTEGER) AS island
      FROM d),
s AS (SELECT market, id, island, count(*) AS len, min(crawled_date) AS start FROM i GROUP BY ALL)
SELECT market, id, count(*) AS streaks, max(len) AS longest,
       arg_min(start, (-len, start)) AS longest_start
FROM s GROUP BY market, id
