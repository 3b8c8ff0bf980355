-- The rule set of 'ACH' payments, after defaults.
SELECT seq, payment_id, type, list_sort(list_distinct(type_codes)) AS errors
FROM ({{_payment_codes}}) WHERE type = 'ACH'
