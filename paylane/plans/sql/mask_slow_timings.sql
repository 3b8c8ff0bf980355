-- Harness rows with each latency above 100 ms (or NaN) set to null.
SELECT payment_type, database_type, router_type,
       CASE WHEN total_time_ms <= 100 AND NOT (lower(CAST(total_time_ms AS VARCHAR)) IN ('nan', '-nan')) THEN total_time_ms END AS total_time_ms,
       CASE WHEN persistence_time <= 100 AND NOT (lower(CAST(persistence_time AS VARCHAR)) IN ('nan', '-nan')) THEN persistence_time END AS persistence_time,
       CASE WHEN router_processing_time <= 100 AND NOT (lower(CAST(router_processing_time AS VARCHAR)) IN ('nan', '-nan')) THEN router_processing_time END AS router_processing_time
FROM harness_timings
