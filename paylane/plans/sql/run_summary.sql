-- Payments processed, failed payments, mean total latency and the span of the logs.
SELECT (SELECT count(DISTINCT payment_id) FROM routing_log) AS total_payments,
       (SELECT count(DISTINCT payment_id) FROM (
            SELECT payment_id FROM routing_log WHERE route_status = 'error'
            UNION ALL SELECT payment_id FROM storage_log WHERE error IS NOT NULL)) AS errors,
       coalesce((SELECT avg(total_ms) FROM ({{build_timings_from_logs}})), 0.0) AS avg_total_ms,
       coalesce((SELECT (epoch_us(max(e)) - epoch_us(min(s))) / 1e6 FROM (
            SELECT started_at AS s, ended_at AS e FROM routing_log
            UNION ALL SELECT started_at, ended_at FROM storage_log)), 0.0) AS total_duration_s
