-- Both timing layouts in the common layout, tagged by layout.
SELECT 'H' AS layout, * FROM ({{_harness}})
UNION ALL
SELECT 'P' AS layout, * FROM ({{_processor}})
