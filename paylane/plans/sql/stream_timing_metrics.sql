-- Per payment type: rows, mean and maximum total latency, mean db latency.
SELECT payment_type, count(*) AS count, avg(total_ms) AS avg_total_ms, max(total_ms) AS max_total_ms,
       avg(db_ms) AS avg_db_ms
FROM ({{_processor}}) GROUP BY payment_type
