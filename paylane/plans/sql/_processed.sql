-- Routed payments with their store and storage outcome against the current stores.
WITH x AS (
    SELECT r.*, f.fits,
           CASE WHEN r.route = 'error' THEN NULL WHEN r.database = 'mongodb' THEN 'mongodb'
                WHEN r.database = 'redis' THEN 'redis' ELSE 'postgres' END AS store
    FROM ({{_routed_payments}}) r
    JOIN (SELECT DISTINCT seq, payment_id, fits FROM ({{_relational_fit}})) f
      ON r.seq = f.seq AND r.payment_id IS NOT DISTINCT FROM f.payment_id
), c AS (
    SELECT *, coalesce((store = 'postgres' AND fits) OR store = 'mongodb', false) AS cand FROM x
), k AS (
    SELECT *, row_number() OVER (PARTITION BY store, payment_id, cand ORDER BY seq) AS k FROM c
), h AS (
    SELECT DISTINCT 'postgres' AS store, payment_id FROM payment_rows
    UNION SELECT DISTINCT 'mongodb', payment_id FROM payment_docs
)
SELECT k.*, CASE WHEN k.store IS NULL OR k.store = 'redis' THEN NULL
                 WHEN k.store = 'postgres' AND NOT k.fits THEN 'constraint'
                 WHEN h.payment_id IS NOT NULL OR NOT k.cand OR k.k > 1 THEN 'duplicate' END AS store_error
FROM k LEFT JOIN h ON k.store = h.store AND k.payment_id = h.payment_id
