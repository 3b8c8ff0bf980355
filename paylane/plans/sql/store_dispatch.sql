-- The store each payment's database label selects (exact match, else relational).
SELECT seq, payment_id, database,
       CASE WHEN database = 'mongodb' THEN 'mongodb' WHEN database = 'redis' THEN 'redis' ELSE 'postgres' END AS store
FROM payments
