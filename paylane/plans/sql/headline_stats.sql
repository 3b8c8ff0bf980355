-- Timed payments, mean and p95 of total latency (0 when none).
SELECT count(*) AS total_payments, coalesce(avg(total_ms), 0) AS avg_total_ms,
       coalesce(quantile_cont(total_ms, 0.95), 0) AS p95_total_ms
FROM ({{_harness}})
