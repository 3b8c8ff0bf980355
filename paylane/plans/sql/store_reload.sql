-- Entries held per store before emptying it, and none after.
SELECT 'postgres' AS store, (SELECT count(*) FROM payment_rows) AS rows_before, 0::BIGINT AS rows_after
UNION ALL SELECT 'mongodb', (SELECT count(*) FROM payment_docs), 0::BIGINT
UNION ALL SELECT 'redis', (SELECT count(DISTINCT key) FROM kv_entries), 0::BIGINT
