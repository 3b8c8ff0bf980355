-- Routing decisions of the rows whose type is exactly 'CRYPTO'.
SELECT * FROM ({{route_payments}}) WHERE type = 'CRYPTO'
