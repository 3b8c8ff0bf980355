-- Each payment on exactly one side: valid, or quarantine with its codes.
SELECT seq, payment_id, type, CASE WHEN len(errors) = 0 THEN 'valid' ELSE 'quarantine' END AS side, errors
FROM ({{_validated_payments}})
