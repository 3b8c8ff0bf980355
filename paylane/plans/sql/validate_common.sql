-- Id present, amount present and strictly positive.
SELECT seq, payment_id, type, list_sort(list_distinct(common_codes)) AS errors FROM ({{_payment_codes}})
