-- Summary by route over the harness layout (route = router_type).
SELECT route, 'total' AS measure, count(total_ms) AS count, round_even(round_even((avg(total_ms)) * 1e8, 0) / 1e6, 0) / 100 AS mean, round_even(round_even((quantile_cont(total_ms, 0.5)) * 1e8, 0) / 1e6, 0) / 100 AS median, round_even(round_even((quantile_cont(total_ms, 0.95)) * 1e8, 0) / 1e6, 0) / 100 AS p95
FROM ({{_harness}})
WHERE route IS NOT NULL
GROUP BY route
UNION ALL
SELECT route, 'router' AS measure, count(total_ms) AS count, round_even(round_even((avg(router_ms)) * 1e8, 0) / 1e6, 0) / 100 AS mean, round_even(round_even((quantile_cont(router_ms, 0.5)) * 1e8, 0) / 1e6, 0) / 100 AS median, round_even(round_even((quantile_cont(router_ms, 0.95)) * 1e8, 0) / 1e6, 0) / 100 AS p95
FROM ({{_harness}})
WHERE route IS NOT NULL
GROUP BY route
