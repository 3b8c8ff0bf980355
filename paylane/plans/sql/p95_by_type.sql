-- Per payment type: rows, mean and p95 of total latency.
SELECT payment_type, count(*) AS count, avg(total_ms) AS avg_total_ms,
       quantile_cont(total_ms, 0.95) AS p95_total_ms
FROM ({{_processor}}) GROUP BY payment_type
