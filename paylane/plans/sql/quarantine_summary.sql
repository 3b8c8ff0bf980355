-- Failing rows per type and error code.
SELECT type, code, count(*) AS rows
FROM (SELECT type, unnest(errors) AS code FROM ({{_validated_payments}}))
GROUP BY type, code
