-- Per id the earliest distinct qualifying routing and storage lines, matched.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY started_at, flush_started_at, ended_at, payment_type, route) AS k
    FROM (SELECT DISTINCT * FROM routing_log WHERE route_status <> 'error' AND ended_at IS NOT NULL)
), s AS (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY started_at, ended_at, database) AS k
    FROM (SELECT DISTINCT * FROM storage_log WHERE error IS NULL)
)
SELECT r.payment_id, r.payment_type, r.route, s.database,
       r.started_at AS routing_started_at, r.flush_started_at AS routing_flush_started_at,
       r.ended_at AS routing_ended_at, s.started_at AS storage_started_at, s.ended_at AS storage_ended_at
FROM r JOIN s ON r.payment_id = s.payment_id AND r.k = 1 AND s.k = 1
