-- Harness timing rows in the common layout (NaN read as null).
SELECT payment_type, router_type AS route, database_type AS database,
       CASE WHEN (lower(CAST(persistence_time AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE persistence_time END AS db_ms, CASE WHEN (lower(CAST(router_processing_time AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE router_processing_time END AS router_ms,
       CASE WHEN (lower(CAST(total_time_ms AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE total_time_ms END AS total_ms
FROM harness_timings
