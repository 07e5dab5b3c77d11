-- Report rows for run date 2023-06-14 over the lake tables (DuckDB).
WITH f AS (
  SELECT DISTINCT rank, revenue, crawled_date, id, market FROM revenue_lake
), fa AS (
  SELECT *, CASE WHEN regexp_full_match(replace(revenue, ',', ''), '[0-9]+')
                 THEN TRY_CAST(replace(revenue, ',', '') AS BIGINT) END AS amount
  FROM f
), latest AS (
  SELECT movie_id, title FROM (
    SELECT movie_id, title, row_number() OVER (PARTITION BY movie_id ORDER BY crawled_date DESC,
           title ASC NULLS LAST, url ASC NULLS LAST, director ASC NULLS LAST) AS rn
    FROM movies_lake WHERE movie_id IS NOT NULL) WHERE rn = 1
), anchor AS (
  SELECT max(crawled_date) AS a FROM fa WHERE id IN (SELECT movie_id FROM movies_lake)
), moves AS (
  SELECT market, id, crawled_date,
         coalesce(lag(rank) OVER (PARTITION BY market, id ORDER BY crawled_date) - rank, 0) AS rc
  FROM (SELECT market, id, crawled_date, min(rank) AS rank FROM fa GROUP BY market, id, crawled_date)
), agg AS (
  SELECT market, id, sum(amount) AS total,
         sum(CASE WHEN crawled_date BETWEEN a - 7 AND a THEN amount END) AS week,
         max(CASE WHEN crawled_date BETWEEN a - 7 AND a THEN 1 ELSE 0 END) AS active,
         max(crawled_date) AS last
  FROM fa CROSS JOIN anchor GROUP BY market, id
)
SELECT agg.market, agg.id, latest.title, CAST(total AS BIGINT) AS total_revenue,
       CAST(week AS BIGINT) AS week_revenue, CAST(m.rc AS INTEGER) AS rank_change,
       '2023' AS year, '06' AS month, '14' AS day
FROM agg
JOIN latest ON latest.movie_id = agg.id
JOIN moves m ON m.market = agg.market AND m.id = agg.id AND m.crawled_date = agg.last
WHERE active = 1
