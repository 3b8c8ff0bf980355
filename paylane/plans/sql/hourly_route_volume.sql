-- Payments and money per route in hourly windows of creation time.
SELECT time_bucket(INTERVAL 1 HOUR, created_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, created_at) + INTERVAL 1 HOUR AS window_end,
       route, count(*) AS payments,
       sum(CASE WHEN (lower(CAST(amount AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE amount END) AS amount
FROM ({{_routed_payments}}) WHERE created_at IS NOT NULL
GROUP BY ALL
