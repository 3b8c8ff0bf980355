-- Per feed source: messages, readable creation times, arrivals more than an hour late, lateness p50/p95/max.
WITH f AS (
    SELECT seq, source, received_at, body,
           regexp_replace(body, '([:\[,]\s*)-?(NaN|Infinity)(\s*[,\]}])', '\1null\3', 'g') AS j FROM payment_feed
), o AS (
    SELECT seq, source, received_at,
           CASE WHEN ltrim(body) LIKE '{%' AND json_valid(j) AND json_type(CAST(j AS JSON)) = 'OBJECT'
                THEN CAST(j AS JSON) END AS d
    FROM f
), c AS (
    SELECT seq, source, received_at,
           CASE WHEN json_type(d -> 'created_at') = 'VARCHAR' AND regexp_matches(d ->> 'created_at', '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$')
                THEN TRY_CAST(d ->> 'created_at' AS TIMESTAMPTZ) END AS created
    FROM o
), l AS (
    SELECT source, (epoch_us(received_at) - epoch_us(created)) / 1e6 AS lateness_s FROM c
)
SELECT source, count(*) AS messages, count(lateness_s) AS timed, count_if(lateness_s > 3600.0) AS late,
       quantile_cont(lateness_s, 0.5) AS p50_lateness_s, quantile_cont(lateness_s, 0.95) AS p95_lateness_s,
       max(lateness_s) AS max_lateness_s
FROM l GROUP BY source
