-- Every rule applied to each payment, all failures of a row together.
SELECT seq, payment_id, type, errors, len(errors) = 0 AS valid FROM ({{_validated_payments}})
