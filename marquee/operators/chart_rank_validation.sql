-- Charts failing the rank sequence or amount order checks (DuckDB).
WITH f AS (SELECT market, crawled_date, rank, CASE WHEN regexp_full_match(replace(revenue, ',', ''), '[0-9]+') THEN TRY_CAST(replace(revenue, ',', '') AS BIGINT) END AS amount FROM movie_revenue),
c AS (
  SELECT market, crawled_date, count(*) AS n,
         coalesce(count(rank) = count(*) AND count(DISTINCT rank) = count(*) AND min(rank) = 1
                  AND max(rank) = count(*), false) AS ranks_ok,
         count(*) FILTER (WHERE amount IS NULL) AS null_amounts
  FROM f GROUP BY market, crawled_date),
bad AS (
  SELECT DISTINCT a.market, a.crawled_date FROM f a JOIN f b
    ON a.market = b.market AND a.crawled_date = b.crawled_date
   AND a.rank < b.rank AND a.amount < b.amount)
SELECT c.market, c.crawled_date, c.n, c.ranks_ok,
       (bad.market IS NULL) AS order_ok, c.null_amounts
FROM c LEFT JOIN bad ON bad.market = c.market AND bad.crawled_date = c.crawled_date
WHERE NOT c.ranks_ok OR bad.market IS NOT NULL
