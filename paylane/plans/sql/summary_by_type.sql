-- Per type and measure: non-null total count, mean, median, p95; 2 decimals.
SELECT payment_type, 'db' AS measure, count(total_ms) AS count, round_even(round_even((avg(db_ms)) * 1e8, 0) / 1e6, 0) / 100 AS mean, round_even(round_even((quantile_cont(db_ms, 0.5)) * 1e8, 0) / 1e6, 0) / 100 AS median, round_even(round_even((quantile_cont(db_ms, 0.95)) * 1e8, 0) / 1e6, 0) / 100 AS p95
FROM ({{_harness}})
WHERE payment_type IS NOT NULL
GROUP BY payment_type
UNION ALL
SELECT payment_type, 'router' AS measure, count(total_ms) AS count, round_even(round_even((avg(router_ms)) * 1e8, 0) / 1e6, 0) / 100 AS mean, round_even(round_even((quantile_cont(router_ms, 0.5)) * 1e8, 0) / 1e6, 0) / 100 AS median, round_even(round_even((quantile_cont(router_ms, 0.95)) * 1e8, 0) / 1e6, 0) / 100 AS p95
FROM ({{_harness}})
WHERE payment_type IS NOT NULL
GROUP BY payment_type
UNION ALL
SELECT payment_type, 'total' AS measure, count(total_ms) AS count, round_even(round_even((avg(total_ms)) * 1e8, 0) / 1e6, 0) / 100 AS mean, round_even(round_even((quantile_cont(total_ms, 0.5)) * 1e8, 0) / 1e6, 0) / 100 AS median, round_even(round_even((quantile_cont(total_ms, 0.95)) * 1e8, 0) / 1e6, 0) / 100 AS p95
FROM ({{_harness}})
WHERE payment_type IS NOT NULL
GROUP BY payment_type
