-- One outcome per payment: route, publication, store and whether it was stored.
SELECT seq, payment_id, route, topic, route_status, topic IS NOT NULL AS published, store,
       store IS NOT NULL AND store_error IS NULL AS stored, store_error
FROM ({{_processed}})
