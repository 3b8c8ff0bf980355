-- New entries when every payment is written to all three stores.
SELECT 'postgres' AS store, payment_id, min(seq) AS seq FROM ({{_relational_fit}})
WHERE fits AND payment_id NOT IN (SELECT payment_id FROM payment_rows) GROUP BY payment_id
UNION ALL
SELECT 'mongodb', payment_id, min(seq) FROM payments
WHERE payment_id IS NOT NULL AND payment_id NOT IN (SELECT payment_id FROM payment_docs) GROUP BY payment_id
UNION ALL
SELECT 'redis', payment_id, max(seq) FROM payments WHERE payment_id IS NOT NULL GROUP BY payment_id
