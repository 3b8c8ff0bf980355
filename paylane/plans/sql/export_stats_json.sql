-- The statistics document flattened to (section, group_key, stat, value).
WITH t AS ({{_processor}}),
o AS (SELECT count(*) AS total_payments, avg(total_ms) AS avg_total_ms, quantile_cont(total_ms, 0.95) AS p95_total_ms,
             avg(db_ms) AS avg_db_ms, avg(router_ms) AS avg_router_ms FROM t),
bt AS (SELECT payment_type, count(*) AS count, avg(total_ms) AS avg_total_ms, quantile_cont(total_ms, 0.95) AS p95_total_ms
       FROM t GROUP BY payment_type),
bd AS (SELECT database, count(*) AS count, avg(db_ms) AS avg_db_ms, quantile_cont(db_ms, 0.95) AS p95_db_ms
       FROM t GROUP BY database)
SELECT 'summary' AS section, NULL::VARCHAR AS group_key, 'total_payments' AS stat, total_payments::DOUBLE AS value FROM o
UNION ALL SELECT 'summary', NULL, 'avg_total_ms', avg_total_ms FROM o
UNION ALL SELECT 'summary', NULL, 'p95_total_ms', p95_total_ms FROM o
UNION ALL SELECT 'summary', NULL, 'avg_db_ms', avg_db_ms FROM o
UNION ALL SELECT 'summary', NULL, 'avg_router_ms', avg_router_ms FROM o
UNION ALL SELECT 'by_payment_type', coalesce(payment_type, ''), 'count', count::DOUBLE FROM bt
UNION ALL SELECT 'by_payment_type', coalesce(payment_type, ''), 'avg_total_ms', avg_total_ms FROM bt
UNION ALL SELECT 'by_payment_type', coalesce(payment_type, ''), 'p95_total_ms', p95_total_ms FROM bt
UNION ALL SELECT 'by_database', coalesce(database, ''), 'count', count::DOUBLE FROM bd
UNION ALL SELECT 'by_database', coalesce(database, ''), 'avg_db_ms', avg_db_ms FROM bd
UNION ALL SELECT 'by_database', coalesce(database, ''), 'p95_db_ms', p95_db_ms FROM bd
