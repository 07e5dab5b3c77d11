-- Payloads pushed after midnight starting logical_date + 4 days, with whole hours late (DuckDB).
SELECT payload_id, task_id, market, logical_date, pushed_at,
       CAST(floor(epoch(pushed_at - CAST(logical_date + 1 AS TIMESTAMP)) / 3600) AS BIGINT) AS hours_late
FROM crawl_payloads WHERE pushed_at > CAST(logical_date + 4 AS TIMESTAMP)
