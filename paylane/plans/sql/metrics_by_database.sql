-- Per database label (null its own group): rows and mean persistence latency.
SELECT database, count(*) AS count, coalesce(avg(db_ms), 0) AS avg_db_ms
FROM ({{_harness}}) GROUP BY database
