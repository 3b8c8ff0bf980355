-- The load-run metrics document as rows: run summary, per-type and per-store metrics.
WITH s AS (
    SELECT CAST(count(*) AS DOUBLE) AS total_payments, CAST(count_if(total_ms IS NULL) AS DOUBLE) AS errors,
           coalesce(avg(total_ms), 0.0) AS avg_total_ms, 0.0 AS total_duration_s
    FROM ({{_harness}})
), t AS (
    SELECT payment_type, CAST(count AS DOUBLE) AS count, avg_total_ms, avg_db_ms, avg_router_ms, p50, p95, p99
    FROM ({{metrics_by_type}})
), d AS (
    SELECT database, CAST(count AS DOUBLE) AS count, avg_db_ms FROM ({{metrics_by_database}})
)
SELECT 'summary' AS section, NULL::VARCHAR AS group_key, NULL::VARCHAR AS measure, stat, value
FROM s UNPIVOT INCLUDE NULLS (value FOR stat IN (total_payments, errors, avg_total_ms, total_duration_s))
UNION ALL
SELECT 'metrics_by_type', payment_type, NULL, stat, value
FROM t UNPIVOT INCLUDE NULLS (value FOR stat IN (count, avg_total_ms, avg_db_ms, avg_router_ms, p50, p95, p99))
UNION ALL
SELECT 'metrics_by_database', database, NULL, stat, value
FROM d UNPIVOT INCLUDE NULLS (value FOR stat IN (count, avg_db_ms))
