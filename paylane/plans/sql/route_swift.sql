-- Routing decisions of the rows whose type is exactly 'SWIFT'.
SELECT * FROM ({{route_payments}}) WHERE type = 'SWIFT'
