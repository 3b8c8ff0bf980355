-- Ids published but never stored, or stored but never published.
WITH pub AS (
    SELECT key AS payment_id, count(*) AS messages FROM topic_messages
    WHERE topic <> 'error-payments' AND key <> 'unknown' GROUP BY key
), st AS (
    SELECT payment_id, CAST(count(DISTINCT store) AS INTEGER) AS stores FROM (
        SELECT payment_id, 'postgres' AS store FROM payment_rows
        UNION ALL SELECT payment_id, 'mongodb' FROM payment_docs
        UNION ALL SELECT CASE WHEN starts_with(key, 'payment:') THEN substr(key, 9) ELSE key END, 'redis' FROM kv_entries
    ) GROUP BY payment_id
)
SELECT coalesce(pub.payment_id, st.payment_id) AS payment_id,
       CASE WHEN st.payment_id IS NULL THEN 'published_not_stored' ELSE 'stored_not_published' END AS state,
       coalesce(pub.messages, 0) AS messages, coalesce(st.stores, 0) AS stores
FROM pub FULL OUTER JOIN st ON pub.payment_id = st.payment_id
WHERE pub.payment_id IS NULL OR st.payment_id IS NULL
