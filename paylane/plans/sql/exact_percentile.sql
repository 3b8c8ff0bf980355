-- Interpolated percentiles of total latency at the default ranks (0 when empty).
SELECT 0.0 AS p, coalesce(quantile_cont(total_ms, 0.0), 0.0) AS value FROM ({{_processor}})
UNION ALL
SELECT 25.0 AS p, coalesce(quantile_cont(total_ms, 0.25), 0.0) AS value FROM ({{_processor}})
UNION ALL
SELECT 50.0 AS p, coalesce(quantile_cont(total_ms, 0.5), 0.0) AS value FROM ({{_processor}})
UNION ALL
SELECT 75.0 AS p, coalesce(quantile_cont(total_ms, 0.75), 0.0) AS value FROM ({{_processor}})
UNION ALL
SELECT 90.0 AS p, coalesce(quantile_cont(total_ms, 0.9), 0.0) AS value FROM ({{_processor}})
UNION ALL
SELECT 95.0 AS p, coalesce(quantile_cont(total_ms, 0.95), 0.0) AS value FROM ({{_processor}})
UNION ALL
SELECT 99.0 AS p, coalesce(quantile_cont(total_ms, 0.99), 0.0) AS value FROM ({{_processor}})
UNION ALL
SELECT 100.0 AS p, coalesce(quantile_cont(total_ms, 1.0), 0.0) AS value FROM ({{_processor}})
