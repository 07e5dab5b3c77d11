-- Hand-over groups pushed more than once (DuckDB).
SELECT dag_id, task_id, market, logical_date, count(*) AS tries,
       count(DISTINCT payload) AS distinct_payloads, min(pushed_at) AS first_pushed, max(pushed_at) AS last_pushed
FROM crawl_payloads GROUP BY dag_id, task_id, market, logical_date HAVING count(*) > 1
