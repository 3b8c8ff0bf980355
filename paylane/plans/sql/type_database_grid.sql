-- Per type and database: persistence mean/median/p95 in display order.
SELECT payment_type, database,
       CAST(row_number() OVER (ORDER BY payment_type ASC NULLS LAST,
            coalesce(list_position(['postgres', 'mongodb', 'redis'], database), 4), database ASC NULLS LAST) AS INTEGER) AS row_order,
       mean, median, p95
FROM (SELECT payment_type, database, avg(db_ms) AS mean,
             quantile_cont(db_ms, 0.5) AS median, quantile_cont(db_ms, 0.95) AS p95
      FROM ({{_processor}}) GROUP BY payment_type, database)
