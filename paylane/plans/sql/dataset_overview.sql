-- Row count and sorted distinct labels of a processor timing table.
SELECT count(*) AS total_records,
       coalesce(array_to_string(list_sort(list_distinct(list(payment_type))), ', '), '') AS payment_types,
       coalesce(array_to_string(list_sort(list_distinct(list(database))), ', '), '') AS databases,
       coalesce(array_to_string(list_sort(list_distinct(list(route))), ', '), '') AS routes
FROM ({{_processor}})
