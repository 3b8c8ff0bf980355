-- Count, mean, std, min, max per type, database and measure; 2 decimals.
SELECT payment_type, database, 'db' AS measure, count(db_ms) AS count, round_even(round_even((avg(db_ms)) * 1e8, 0) / 1e6, 0) / 100 AS mean, round_even(round_even((stddev_samp(db_ms)) * 1e8, 0) / 1e6, 0) / 100 AS std, round_even(round_even((min(db_ms)) * 1e8, 0) / 1e6, 0) / 100 AS min, round_even(round_even((max(db_ms)) * 1e8, 0) / 1e6, 0) / 100 AS max
FROM ({{_processor}})
WHERE payment_type IS NOT NULL AND database IS NOT NULL
GROUP BY payment_type, database
UNION ALL
SELECT payment_type, database, 'router' AS measure, count(router_ms) AS count, round_even(round_even((avg(router_ms)) * 1e8, 0) / 1e6, 0) / 100 AS mean, round_even(round_even((stddev_samp(router_ms)) * 1e8, 0) / 1e6, 0) / 100 AS std, round_even(round_even((min(router_ms)) * 1e8, 0) / 1e6, 0) / 100 AS min, round_even(round_even((max(router_ms)) * 1e8, 0) / 1e6, 0) / 100 AS max
FROM ({{_processor}})
WHERE payment_type IS NOT NULL AND database IS NOT NULL
GROUP BY payment_type, database
UNION ALL
SELECT payment_type, database, 'total' AS measure, count(total_ms) AS count, round_even(round_even((avg(total_ms)) * 1e8, 0) / 1e6, 0) / 100 AS mean, round_even(round_even((stddev_samp(total_ms)) * 1e8, 0) / 1e6, 0) / 100 AS std, round_even(round_even((min(total_ms)) * 1e8, 0) / 1e6, 0) / 100 AS min, round_even(round_even((max(total_ms)) * 1e8, 0) / 1e6, 0) / 100 AS max
FROM ({{_processor}})
WHERE payment_type IS NOT NULL AND database IS NOT NULL
GROUP BY payment_type, database
