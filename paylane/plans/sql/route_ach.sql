-- Routing decisions of the rows whose type is exactly 'ACH'.
SELECT * FROM ({{route_payments}}) WHERE type = 'ACH'
