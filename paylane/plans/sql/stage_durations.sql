-- Durations of every routing and storage log line, duplicates included.
SELECT 'routing' AS log, payment_id, started_at,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1000.0 AS duration_ms,
       (epoch_us(ended_at) - epoch_us(flush_started_at)) / 1000.0 AS flush_ms
FROM routing_log
UNION ALL
SELECT 'storage', payment_id, started_at, (epoch_us(ended_at) - epoch_us(started_at)) / 1000.0, NULL
FROM storage_log
