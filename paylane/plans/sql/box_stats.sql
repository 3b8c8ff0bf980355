-- Rank quartiles, whiskers and mean of total latency per payment type.
WITH src AS (SELECT payment_type, total_ms AS value FROM ({{_processor}}) WHERE payment_type IS NOT NULL),
groups AS (SELECT DISTINCT payment_type FROM src),
v AS (SELECT payment_type, value,
             row_number() OVER (PARTITION BY payment_type ORDER BY value) - 1 AS i,
             count(*) OVER (PARTITION BY payment_type) AS n
      FROM src WHERE value IS NOT NULL),
q AS (SELECT payment_type, max(n) AS n, avg(value) AS mean,
             max(CASE WHEN i = floor(n / 4) THEN value END) AS q1,
             max(CASE WHEN i = floor(n / 2) THEN value END) AS median,
             max(CASE WHEN i = floor(3 * n / 4) THEN value END) AS q3
      FROM v GROUP BY payment_type),
w AS (SELECT v.payment_type,
             min(CASE WHEN value >= q1 - 1.5 * (q3 - q1) THEN value END) AS lower_whisker,
             max(CASE WHEN value <= q3 + 1.5 * (q3 - q1) THEN value END) AS upper_whisker
      FROM v JOIN q USING (payment_type) GROUP BY v.payment_type)
SELECT g.payment_type, coalesce(q.n, 0) AS n, coalesce(q1, 0.0) AS q1, coalesce(median, 0.0) AS median,
       coalesce(q3, 0.0) AS q3, coalesce(lower_whisker, 0.0) AS lower_whisker,
       coalesce(upper_whisker, 0.0) AS upper_whisker, coalesce(mean, 0.0) AS mean
FROM groups g LEFT JOIN q USING (payment_type) LEFT JOIN w USING (payment_type)
