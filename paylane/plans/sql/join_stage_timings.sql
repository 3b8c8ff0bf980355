-- Each payment's chosen routing and storage lines in one row.
SELECT payment_id, payment_type, route, database, routing_started_at, routing_ended_at,
       storage_started_at, storage_ended_at
FROM ({{_stage_pairs}})
