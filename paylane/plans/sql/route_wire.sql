-- Routing decisions of the rows whose type is exactly 'WIRE'.
SELECT * FROM ({{route_payments}}) WHERE type = 'WIRE'
