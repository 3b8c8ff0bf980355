-- Processor timing rows as written to CSV and read back (NaN written as empty).
SELECT payment_type, router_type, database, CASE WHEN (lower(CAST(db_persistence_time_ms AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE db_persistence_time_ms END AS db_persistence_time_ms,
       CASE WHEN (lower(CAST(kafka_time_ms AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE kafka_time_ms END AS kafka_time_ms, CASE WHEN (lower(CAST(total_time_ms AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE total_time_ms END AS total_time_ms
FROM processor_timings
