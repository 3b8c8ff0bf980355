-- Distribution statistics of total and db per database label; 2 decimals.
SELECT database, 'total' AS measure, count(total_ms) AS count, round_even(round_even((avg(total_ms)) * 1e8, 0) / 1e6, 0) / 100 AS mean, round_even(round_even((quantile_cont(total_ms, 0.5)) * 1e8, 0) / 1e6, 0) / 100 AS median, round_even(round_even((stddev_samp(total_ms)) * 1e8, 0) / 1e6, 0) / 100 AS std, round_even(round_even((min(total_ms)) * 1e8, 0) / 1e6, 0) / 100 AS min, round_even(round_even((max(total_ms)) * 1e8, 0) / 1e6, 0) / 100 AS max, round_even(round_even((quantile_cont(total_ms, 0.95)) * 1e8, 0) / 1e6, 0) / 100 AS p95
FROM ({{_harness}})
WHERE database IS NOT NULL
GROUP BY database
UNION ALL
SELECT database, 'db' AS measure, count(db_ms) AS count, round_even(round_even((avg(db_ms)) * 1e8, 0) / 1e6, 0) / 100 AS mean, round_even(round_even((quantile_cont(db_ms, 0.5)) * 1e8, 0) / 1e6, 0) / 100 AS median, round_even(round_even((stddev_samp(db_ms)) * 1e8, 0) / 1e6, 0) / 100 AS std, round_even(round_even((min(db_ms)) * 1e8, 0) / 1e6, 0) / 100 AS min, round_even(round_even((max(db_ms)) * 1e8, 0) / 1e6, 0) / 100 AS max, round_even(round_even((quantile_cont(db_ms, 0.95)) * 1e8, 0) / 1e6, 0) / 100 AS p95
FROM ({{_harness}})
WHERE database IS NOT NULL
GROUP BY database
