-- Urls fetched successfully at least twice, with distinct bodies (DuckDB).
SELECT url, count(*) AS ok_fetches,
       count(DISTINCT html) + CASE WHEN count(*) > count(html) THEN 1 ELSE 0 END AS distinct_bodies,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM web_pages WHERE status = 200 GROUP BY url HAVING count(*) >= 2
