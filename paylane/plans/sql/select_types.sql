-- Payments of the seven supported types (no request means all seven).
SELECT seq, payment_id, type FROM payments
WHERE type IN ('SWIFT', 'ACH', 'SEPA', 'WIRE', 'CRYPTO', 'RTP', 'CARD')
