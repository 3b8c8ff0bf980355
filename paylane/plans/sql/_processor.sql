-- Processor timing rows in the common layout (NaN read as null).
SELECT payment_type, router_type AS route, database,
       CASE WHEN (lower(CAST(db_persistence_time_ms AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE db_persistence_time_ms END AS db_ms, CASE WHEN (lower(CAST(kafka_time_ms AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE kafka_time_ms END AS router_ms,
       CASE WHEN (lower(CAST(total_time_ms AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE total_time_ms END AS total_ms
FROM processor_timings
