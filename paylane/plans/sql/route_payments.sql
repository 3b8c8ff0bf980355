-- One routing decision per payment row, duplicates included.
SELECT seq, payment_id, type, route, topic, route_status, reason FROM ({{_routed_payments}})
