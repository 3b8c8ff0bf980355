-- Routing decisions of rows whose type is absent or not one of the seven names.
SELECT * FROM ({{route_payments}})
WHERE type IS NULL OR type NOT IN ('SWIFT', 'ACH', 'SEPA', 'WIRE', 'CRYPTO', 'RTP', 'CARD')
