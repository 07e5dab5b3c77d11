-- Latest chart date per market and title, with the best rank on that date (DuckDB).
WITH l AS (SELECT market, id, max(crawled_date) AS last_seen FROM revenue_lake GROUP BY market, id)
SELECT l.market, l.id, l.last_seen, min(f.rank) AS last_rank
FROM l JOIN revenue_lake f ON f.market = l.market AND f.id = l.id AND f.crawled_date = l.last_seen
GROUP BY l.market, l.id, l.last_seen
