-- Currency length: 3 characters, 3 to 10 for crypto; the seven types only.
SELECT seq, payment_id, type, list_sort(list_distinct(currency_codes)) AS errors
FROM ({{_payment_codes}}) WHERE known_type
