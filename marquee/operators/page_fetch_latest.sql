-- Per url: the latest successful fetch, fetches and failures (DuckDB).
WITH ok AS (SELECT url, page_id, fetched_at,
                   row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
            FROM web_pages WHERE status = 200)
SELECT a.url, ok.page_id, ok.fetched_at, a.fetches, a.failed
FROM (SELECT url, count(*) AS fetches, count(*) FILTER (WHERE status IS DISTINCT FROM 200) AS failed
      FROM web_pages GROUP BY url) a
LEFT JOIN ok ON ok.url = a.url AND ok.rn = 1
