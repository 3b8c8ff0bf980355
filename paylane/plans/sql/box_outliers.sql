-- Total-latency values strictly outside the whiskers of their payment type.
WITH b AS ({{box_stats}})
SELECT t.payment_type, t.total_ms AS value,
       CASE WHEN t.total_ms < b.lower_whisker THEN 'low' ELSE 'high' END AS side
FROM ({{_processor}}) t JOIN b USING (payment_type)
WHERE t.total_ms IS NOT NULL AND (t.total_ms < b.lower_whisker OR t.total_ms > b.upper_whisker)
