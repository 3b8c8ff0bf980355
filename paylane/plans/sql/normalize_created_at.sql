-- Creation time of every JSON-object feed body as naive UTC, or the run time (2026-03-09).
WITH f AS (
    SELECT seq, body, regexp_replace(body, '([:\[,]\s*)-?(NaN|Infinity)(\s*[,\]}])', '\1null\3', 'g') AS j FROM payment_feed
), o AS (
    SELECT seq, CASE WHEN json_valid(j) THEN CAST(j AS JSON) END AS d
    FROM f WHERE ltrim(body) LIKE '{%'
), t AS (
    SELECT seq, CASE WHEN json_type(d -> 'created_at') = 'VARCHAR' THEN d ->> 'created_at' END AS text
    FROM o WHERE d IS NOT NULL AND json_type(d) = 'OBJECT'
), p AS (
    SELECT seq, CASE WHEN regexp_matches(text, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$')
                     THEN CAST(TRY_CAST(text AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS ts
    FROM t
)
SELECT seq, coalesce(ts, TIMESTAMP '2026-03-09 00:00:00') AS created_at, ts IS NULL AS defaulted FROM p
