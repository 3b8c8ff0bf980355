-- Payments with model defaults filled in (run time 2026-03-09 00:00 UTC).
SELECT * REPLACE (
    coalesce(status, 'RECEIVED') AS status,
    coalesce(created_at, TIMESTAMP '2026-03-09 00:00:00') AS created_at,
    coalesce(metadata, '{}') AS metadata,
    coalesce(message_type, CASE WHEN type = 'SWIFT' THEN 'MT103' END) AS message_type,
    coalesce(settlement_method, CASE type WHEN 'SWIFT' THEN 'COVR' WHEN 'RTP' THEN 'REAL_TIME' END) AS settlement_method,
    coalesce(priority, CASE WHEN type = 'RTP' THEN 'HIGH' END) AS priority,
    coalesce(batch_booking, CASE WHEN type = 'SEPA' THEN false END) AS batch_booking
) FROM payments
