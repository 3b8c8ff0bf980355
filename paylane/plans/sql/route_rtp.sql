-- Routing decisions of the rows whose type is exactly 'RTP'.
SELECT * FROM ({{route_payments}}) WHERE type = 'RTP'
