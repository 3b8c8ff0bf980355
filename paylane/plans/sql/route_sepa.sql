-- Routing decisions of the rows whose type is exactly 'SEPA'.
SELECT * FROM ({{route_payments}}) WHERE type = 'SEPA'
