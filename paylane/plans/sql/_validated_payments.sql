-- Defaulted payments with the sorted distinct union of all their error codes.
SELECT * EXCLUDE (common_codes, currency_codes, type_codes, known_type),
    list_sort(list_distinct(list_concat(
        common_codes,
        CASE WHEN known_type THEN currency_codes ELSE [] END,
        coalesce(type_codes, []),
        CASE WHEN NOT known_type THEN ['type:unknown'] ELSE [] END))) AS errors
FROM ({{_payment_codes}})
