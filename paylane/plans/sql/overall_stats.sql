-- One row of overall processor latency figures.
SELECT count(*) AS total_payments, avg(total_ms) AS avg_total_ms,
       quantile_cont(total_ms, 0.95) AS p95_total_ms, avg(db_ms) AS avg_db_ms, avg(router_ms) AS avg_router_ms
FROM ({{_processor}})
