-- Routing decisions of the rows whose type is exactly 'CARD'.
SELECT * FROM ({{route_payments}}) WHERE type = 'CARD'
