-- First write of an id wins unless the relational store holds it; null ids are refused.
WITH p AS (
    SELECT seq, payment_id, row_number() OVER (PARTITION BY payment_id ORDER BY seq) AS k FROM payments
), s AS (SELECT DISTINCT payment_id FROM payment_rows)
SELECT p.seq, p.payment_id,
       p.payment_id IS NOT NULL AND s.payment_id IS NULL AND p.k = 1 AS accepted,
       CASE WHEN p.payment_id IS NULL THEN 'null' WHEN s.payment_id IS NOT NULL THEN 'stored'
            WHEN p.k > 1 THEN 'duplicate' END AS reason
FROM p LEFT JOIN s ON p.payment_id = s.payment_id
