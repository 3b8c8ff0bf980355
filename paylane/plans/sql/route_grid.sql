-- Per route (null its own group): count, total mean/median/p95, share of rows, order.
SELECT route, CAST(row_number() OVER (ORDER BY route ASC NULLS LAST) AS INTEGER) AS row_order,
       count, mean, median, p95, count * 100.0 / sum(count) OVER () AS pct
FROM (SELECT route, count(*) AS count, avg(total_ms) AS mean,
             quantile_cont(total_ms, 0.5) AS median, quantile_cont(total_ms, 0.95) AS p95
      FROM ({{_processor}}) GROUP BY route)
