-- Per payment type (null its own group): rows, mean latencies, p50/p95/p99 of total.
SELECT payment_type, count(*) AS count,
       coalesce(avg(total_ms), 0) AS avg_total_ms, coalesce(avg(db_ms), 0) AS avg_db_ms,
       coalesce(avg(router_ms), 0) AS avg_router_ms,
       coalesce(quantile_cont(total_ms, 0.5), 0) AS p50, coalesce(quantile_cont(total_ms, 0.95), 0) AS p95,
       coalesce(quantile_cont(total_ms, 0.99), 0) AS p99
FROM ({{_harness}}) GROUP BY payment_type
