-- Payments and money per route, topic and currency; amounts rounded half up
-- to cents from their shortest text before summing.
SELECT route, topic, currency, count(*) AS payments,
       CAST(sum(CASE WHEN amount IS NULL OR (lower(CAST(amount AS VARCHAR)) IN ('nan', '-nan')) THEN NULL
                     ELSE CAST(CAST(amount AS VARCHAR) AS DECIMAL(38, 2)) END) AS DECIMAL(38, 2)) AS total_amount
FROM ({{_routed_payments}})
GROUP BY route, topic, currency
