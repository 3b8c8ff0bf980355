-- Feed messages that fail routing, with their cause and dead letter for the error topic.
WITH f AS (
    SELECT seq, body, regexp_replace(body, '([:\[,]\s*)(-?)(NaN|Infinity)(\s*[,\]}])', '\1"\2\3"\4', 'g') AS j FROM payment_feed
), o AS (
    SELECT seq, body,
           CASE WHEN ltrim(body) LIKE '{%' AND json_valid(j) AND json_type(CAST(j AS JSON)) = 'OBJECT'
                THEN CAST(j AS JSON) END AS d
    FROM f
), c AS (
    SELECT seq, body, d,
        CASE WHEN json_type(d -> 'type') = 'VARCHAR' THEN d ->> 'type' END AS t,
        CASE WHEN json_type(d -> 'amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN TRY_CAST(d ->> 'amount' AS DOUBLE)
             WHEN json_type(d -> 'amount') = 'VARCHAR' AND (d ->> 'amount') IN ('NaN', '-NaN', 'Infinity', '-Infinity')
             THEN CAST(d ->> 'amount' AS DOUBLE) END AS amt
    FROM o
), k AS (
    SELECT seq, body, d, t,
        CASE
            WHEN d IS NULL THEN 'body_json'
            WHEN t IN ('SWIFT', 'ACH', 'SEPA', 'WIRE', 'RTP') AND (d -> 'amount') IS NOT NULL
                 AND NOT coalesce(json_type(d -> 'amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
                                  OR (d ->> 'amount') IN ('NaN', '-NaN', 'Infinity', '-Infinity'), false)
                 THEN 'amount_invalid'
            WHEN t = 'CRYPTO' AND (d -> 'currency') IS NOT NULL AND json_type(d -> 'currency') <> 'VARCHAR'
                 THEN 'currency_invalid'
            WHEN (d -> 'payment_id') IS NULL
                 AND NOT coalesce(t = 'RTP' AND CASE WHEN amt IS NULL OR isnan(amt) THEN 0 ELSE amt END > 100000, false)
                 THEN 'no_id'
        END AS cause
    FROM c
)
SELECT seq,
       CASE WHEN d IS NULL OR (d -> 'payment_id') IS NULL THEN 'unknown'
            WHEN json_type(d -> 'payment_id') = 'NULL' THEN NULL
            WHEN json_type(d -> 'payment_id') = 'VARCHAR' THEN d ->> 'payment_id'
            ELSE CAST(d -> 'payment_id' AS VARCHAR) END AS key,
       'error-payments' AS topic, cause,
       '{"payment": ' || CASE WHEN d IS NULL THEN to_json(body)::VARCHAR ELSE trim(body) END || ', "error": "'
         || CASE cause WHEN 'body_json' THEN 'body is not a JSON object' WHEN 'amount_invalid' THEN 'amount is null or not a number' WHEN 'currency_invalid' THEN 'currency is null or not a string' WHEN 'no_id' THEN 'payment_id is missing' END || '"}' AS value
FROM k WHERE cause IS NOT NULL
