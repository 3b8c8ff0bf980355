-- Payments per route and topic over the whole stream (equal to the batch count).
SELECT route, topic, count(*) AS payments FROM ({{_routed_payments}}) GROUP BY route, topic
