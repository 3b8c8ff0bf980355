-- Per measure: values above 100 ms, non-null values and the slow share.
SELECT measure, slow_count, non_null,
       CASE WHEN non_null = 0 THEN 0.0 ELSE round_even(round_even((slow_count * 100.0 / non_null) * 1e8, 0) / 1e7, 0) / 10 END AS slow_pct
FROM (
    SELECT 'db' AS measure, count_if(db_ms > 100) AS slow_count, count(db_ms) AS non_null FROM ({{_harness}})
    UNION ALL
    SELECT 'router', count_if(router_ms > 100), count(router_ms) FROM ({{_harness}})
    UNION ALL
    SELECT 'total', count_if(total_ms > 100), count(total_ms) FROM ({{_harness}})
)
