-- Six exact percentiles per type, database and measure; 2 decimals.
SELECT payment_type, database, 'db' AS measure, round_even(round_even((quantile_cont(db_ms, 0.25)) * 1e8, 0) / 1e6, 0) / 100 AS p25, round_even(round_even((quantile_cont(db_ms, 0.5)) * 1e8, 0) / 1e6, 0) / 100 AS p50, round_even(round_even((quantile_cont(db_ms, 0.75)) * 1e8, 0) / 1e6, 0) / 100 AS p75, round_even(round_even((quantile_cont(db_ms, 0.9)) * 1e8, 0) / 1e6, 0) / 100 AS p90, round_even(round_even((quantile_cont(db_ms, 0.95)) * 1e8, 0) / 1e6, 0) / 100 AS p95, round_even(round_even((quantile_cont(db_ms, 0.99)) * 1e8, 0) / 1e6, 0) / 100 AS p99
FROM ({{_processor}})
WHERE payment_type IS NOT NULL AND database IS NOT NULL
GROUP BY payment_type, database
UNION ALL
SELECT payment_type, database, 'router' AS measure, round_even(round_even((quantile_cont(router_ms, 0.25)) * 1e8, 0) / 1e6, 0) / 100 AS p25, round_even(round_even((quantile_cont(router_ms, 0.5)) * 1e8, 0) / 1e6, 0) / 100 AS p50, round_even(round_even((quantile_cont(router_ms, 0.75)) * 1e8, 0) / 1e6, 0) / 100 AS p75, round_even(round_even((quantile_cont(router_ms, 0.9)) * 1e8, 0) / 1e6, 0) / 100 AS p90, round_even(round_even((quantile_cont(router_ms, 0.95)) * 1e8, 0) / 1e6, 0) / 100 AS p95, round_even(round_even((quantile_cont(router_ms, 0.99)) * 1e8, 0) / 1e6, 0) / 100 AS p99
FROM ({{_processor}})
WHERE payment_type IS NOT NULL AND database IS NOT NULL
GROUP BY payment_type, database
UNION ALL
SELECT payment_type, database, 'total' AS measure, round_even(round_even((quantile_cont(total_ms, 0.25)) * 1e8, 0) / 1e6, 0) / 100 AS p25, round_even(round_even((quantile_cont(total_ms, 0.5)) * 1e8, 0) / 1e6, 0) / 100 AS p50, round_even(round_even((quantile_cont(total_ms, 0.75)) * 1e8, 0) / 1e6, 0) / 100 AS p75, round_even(round_even((quantile_cont(total_ms, 0.9)) * 1e8, 0) / 1e6, 0) / 100 AS p90, round_even(round_even((quantile_cont(total_ms, 0.95)) * 1e8, 0) / 1e6, 0) / 100 AS p95, round_even(round_even((quantile_cont(total_ms, 0.99)) * 1e8, 0) / 1e6, 0) / 100 AS p99
FROM ({{_processor}})
WHERE payment_type IS NOT NULL AND database IS NOT NULL
GROUP BY payment_type, database
