-- The full latency report of the harness timings as rows (section, group, measure, statistic).
SELECT 'headline' AS section, group_key, measure, stat, value
FROM (SELECT NULL::VARCHAR AS group_key, NULL::VARCHAR AS measure, CAST(total_payments AS DOUBLE) AS total_payments, CAST(avg_total_ms AS DOUBLE) AS avg_total_ms, CAST(p95_total_ms AS DOUBLE) AS p95_total_ms FROM ({{headline_stats}})) UNPIVOT INCLUDE NULLS (value FOR stat IN (total_payments, avg_total_ms, p95_total_ms))
UNION ALL
SELECT 'distribution_by_type' AS section, group_key, measure, stat, value
FROM (SELECT CAST(payment_type AS VARCHAR) AS group_key, measure AS measure, CAST(count AS DOUBLE) AS count, CAST(mean AS DOUBLE) AS mean, CAST(median AS DOUBLE) AS median, CAST(std AS DOUBLE) AS std, CAST(min AS DOUBLE) AS min, CAST(max AS DOUBLE) AS max, CAST(p95 AS DOUBLE) AS p95 FROM ({{distribution_by_type}})) UNPIVOT INCLUDE NULLS (value FOR stat IN (count, mean, median, std, min, max, p95))
UNION ALL
SELECT 'distribution_by_database' AS section, group_key, measure, stat, value
FROM (SELECT CAST(database AS VARCHAR) AS group_key, measure AS measure, CAST(count AS DOUBLE) AS count, CAST(mean AS DOUBLE) AS mean, CAST(median AS DOUBLE) AS median, CAST(std AS DOUBLE) AS std, CAST(min AS DOUBLE) AS min, CAST(max AS DOUBLE) AS max, CAST(p95 AS DOUBLE) AS p95 FROM ({{distribution_by_database}})) UNPIVOT INCLUDE NULLS (value FOR stat IN (count, mean, median, std, min, max, p95))
UNION ALL
SELECT 'slow_share' AS section, group_key, measure, stat, value
FROM (SELECT NULL::VARCHAR AS group_key, measure AS measure, CAST(slow_count AS DOUBLE) AS slow_count, CAST(non_null AS DOUBLE) AS non_null, CAST(slow_pct AS DOUBLE) AS slow_pct FROM ({{slow_share}})) UNPIVOT INCLUDE NULLS (value FOR stat IN (slow_count, non_null, slow_pct))
UNION ALL
SELECT 'summary_by_type' AS section, group_key, measure, stat, value
FROM (SELECT CAST(payment_type AS VARCHAR) AS group_key, measure AS measure, CAST(count AS DOUBLE) AS count, CAST(mean AS DOUBLE) AS mean, CAST(median AS DOUBLE) AS median, CAST(p95 AS DOUBLE) AS p95 FROM ({{summary_by_type}})) UNPIVOT INCLUDE NULLS (value FOR stat IN (count, mean, median, p95))
UNION ALL
SELECT 'summary_by_route' AS section, group_key, measure, stat, value
FROM (SELECT CAST(route AS VARCHAR) AS group_key, measure AS measure, CAST(count AS DOUBLE) AS count, CAST(mean AS DOUBLE) AS mean, CAST(median AS DOUBLE) AS median, CAST(p95 AS DOUBLE) AS p95 FROM ({{_summary_by_route_harness}})) UNPIVOT INCLUDE NULLS (value FOR stat IN (count, mean, median, p95))
UNION ALL
SELECT 'box_capped' AS section, group_key, measure, stat, value
FROM (SELECT dimension || ':' || group_key AS group_key, measure AS measure, CAST(n AS DOUBLE) AS n, CAST(q1 AS DOUBLE) AS q1, CAST(median AS DOUBLE) AS median, CAST(q3 AS DOUBLE) AS q3, CAST(lower_whisker AS DOUBLE) AS lower_whisker, CAST(upper_whisker AS DOUBLE) AS upper_whisker, CAST(mean AS DOUBLE) AS mean FROM ({{box_capped}})) UNPIVOT INCLUDE NULLS (value FOR stat IN (n, q1, median, q3, lower_whisker, upper_whisker, mean))
UNION ALL
SELECT 'box_by_dimension' AS section, group_key, measure, stat, value
FROM (SELECT dimension || ':' || group_key AS group_key, measure AS measure, CAST(n AS DOUBLE) AS n, CAST(q1 AS DOUBLE) AS q1, CAST(median AS DOUBLE) AS median, CAST(q3 AS DOUBLE) AS q3, CAST(lower_whisker AS DOUBLE) AS lower_whisker, CAST(upper_whisker AS DOUBLE) AS upper_whisker, CAST(mean AS DOUBLE) AS mean FROM ({{_box_by_dimension_harness}})) UNPIVOT INCLUDE NULLS (value FOR stat IN (n, q1, median, q3, lower_whisker, upper_whisker, mean))
