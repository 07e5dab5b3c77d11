-- Chart page url of every market for each day from 2023-06-01 to 2023-06-13 (DuckDB).
SELECT m.market, CAST(d.d AS DATE) AS crawled_date,
       'https://charts.example/date/' || strftime(d.d, '%Y-%m-%d') || '/?area=' || m.market AS chart_url
FROM (SELECT DISTINCT market FROM movie_revenue) m,
     range(DATE '2023-06-01', DATE '2023-06-14', INTERVAL 1 DAY) AS d(d)
