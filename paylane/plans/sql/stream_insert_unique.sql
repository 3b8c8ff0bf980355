-- Ids admitted once: the lowest seq of each new id not already stored.
SELECT payment_id, min(seq) AS seq FROM payments
WHERE payment_id IS NOT NULL AND payment_id NOT IN (SELECT payment_id FROM payment_rows)
GROUP BY payment_id
