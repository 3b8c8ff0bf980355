-- Per database: rows, mean and p95 of persistence latency.
SELECT database, count(*) AS count, avg(db_ms) AS avg_db_ms, quantile_cont(db_ms, 0.95) AS p95_db_ms
FROM ({{_processor}}) GROUP BY database
