-- Store contents after emptying the stores and loading the batch.
WITH x AS (
    SELECT r.*, f.fits,
           CASE WHEN r.route = 'error' THEN NULL WHEN r.database = 'mongodb' THEN 'mongodb'
                WHEN r.database = 'redis' THEN 'redis' ELSE 'postgres' END AS store
    FROM ({{_routed_payments}}) r
    JOIN (SELECT DISTINCT seq, payment_id, fits FROM ({{_relational_fit}})) f
      ON r.seq = f.seq AND r.payment_id IS NOT DISTINCT FROM f.payment_id
)
SELECT store, payment_id, min(seq) AS seq FROM x
WHERE payment_id IS NOT NULL AND ((store = 'postgres' AND fits) OR store = 'mongodb')
GROUP BY store, payment_id
UNION ALL
SELECT store, payment_id, max(seq) FROM x WHERE store = 'redis' AND payment_id IS NOT NULL
GROUP BY store, payment_id
