-- Per store and payment type: writes, failed writes, mean and p95 successful write time.
WITH t AS (
    SELECT payment_id, payment_type FROM (
        SELECT payment_id, payment_type,
               row_number() OVER (PARTITION BY payment_id ORDER BY started_at, payment_type) AS k
        FROM (SELECT DISTINCT * FROM routing_log)) WHERE k = 1
), s AS (SELECT DISTINCT payment_id, database, started_at, ended_at, error FROM storage_log)
SELECT s.database, t.payment_type, count(*) AS writes, count(s.error) AS failed,
       avg(CASE WHEN s.error IS NULL THEN (epoch_us(s.ended_at) - epoch_us(s.started_at)) / 1000.0 END) AS mean_ms,
       quantile_cont(CASE WHEN s.error IS NULL THEN (epoch_us(s.ended_at) - epoch_us(s.started_at)) / 1000.0 END, 0.95) AS p95_ms
FROM s LEFT JOIN t USING (payment_id)
GROUP BY s.database, t.payment_type
