-- Box data of db by database, total by type, router by route over the harness layout.
WITH src AS (SELECT * FROM (
    SELECT 'database' AS dimension, database AS group_key, 'db' AS measure, db_ms AS value FROM ({{_harness}})
    UNION ALL SELECT 'payment_type', payment_type, 'total', total_ms FROM ({{_harness}})
    UNION ALL SELECT 'route', route, 'router', router_ms FROM ({{_harness}})
) WHERE group_key IS NOT NULL),
groups AS (SELECT DISTINCT dimension, group_key, measure FROM src),
v AS (SELECT dimension, group_key, measure, value,
             row_number() OVER (PARTITION BY dimension, group_key, measure ORDER BY value) - 1 AS i,
             count(*) OVER (PARTITION BY dimension, group_key, measure) AS n
      FROM src WHERE value IS NOT NULL),
q AS (SELECT dimension, group_key, measure, max(n) AS n, avg(value) AS mean,
             max(CASE WHEN i = floor(n / 4) THEN value END) AS q1,
             max(CASE WHEN i = floor(n / 2) THEN value END) AS median,
             max(CASE WHEN i = floor(3 * n / 4) THEN value END) AS q3
      FROM v GROUP BY dimension, group_key, measure),
w AS (SELECT v.dimension, v.group_key, v.measure,
             min(CASE WHEN value >= q1 - 1.5 * (q3 - q1) THEN value END) AS lower_whisker,
             max(CASE WHEN value <= q3 + 1.5 * (q3 - q1) THEN value END) AS upper_whisker
      FROM v JOIN q USING (dimension, group_key, measure) GROUP BY v.dimension, v.group_key, v.measure)
SELECT g.dimension, g.group_key, g.measure, coalesce(q.n, 0) AS n, coalesce(q1, 0.0) AS q1, coalesce(median, 0.0) AS median,
       coalesce(q3, 0.0) AS q3, coalesce(lower_whisker, 0.0) AS lower_whisker,
       coalesce(upper_whisker, 0.0) AS upper_whisker, coalesce(mean, 0.0) AS mean
FROM groups g LEFT JOIN q USING (dimension, group_key, measure) LEFT JOIN w USING (dimension, group_key, measure)
