-- Published messages of all topics decoded, the payment of a dead letter included.
WITH m AS (
    SELECT topic, kafka_partition, kafka_offset, key, topic = 'error-payments' AS dead_letter,
           CASE WHEN topic = 'error-payments' THEN CAST(value AS JSON) -> 'payment' ELSE CAST(value AS JSON) END AS p,
           CASE WHEN topic = 'error-payments' THEN CAST(value AS JSON) -> 'error' END AS e
    FROM topic_messages
    WHERE topic IN ('normal-payments', 'high-value-payments', 'major-crypto-payments', 'alt-crypto-payments', 'rtp-payments', 'card-payments', 'unknown-payments', 'error-payments')
), f AS (
    SELECT *, CASE WHEN json_type(p -> 'created_at') = 'VARCHAR' THEN p ->> 'created_at' END AS t FROM m
)
SELECT topic, kafka_partition, kafka_offset, key, dead_letter,
       CASE WHEN json_type(p -> 'payment_id') = 'VARCHAR' THEN p ->> 'payment_id' END AS payment_id,
       CASE WHEN json_type(p -> 'type') = 'VARCHAR' THEN p ->> 'type' END AS type,
       CASE WHEN json_type(p -> 'amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(p ->> 'amount' AS DOUBLE)
            WHEN json_type(p -> 'amount') = 'VARCHAR' AND regexp_matches(p ->> 'amount', '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$|^\s*[+-]?(NaN|Infinity)\s*$')
            THEN TRY_CAST(trim(p ->> 'amount') AS DOUBLE) END AS amount,
       CASE WHEN json_type(p -> 'currency') = 'VARCHAR' THEN p ->> 'currency' END AS currency,
       coalesce(
           CASE WHEN regexp_matches(t, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$')
                THEN CAST(TRY_CAST(t AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END,
           CASE WHEN regexp_matches(t, '^-?\d+(\.\d+)?$')
                THEN CAST(to_timestamp(CASE WHEN abs(CAST(t AS DOUBLE)) > 2e10 THEN CAST(t AS DOUBLE) / 1e3
                                            ELSE CAST(t AS DOUBLE) END) AT TIME ZONE 'UTC' AS TIMESTAMP) END
       ) AS created_at,
       CASE WHEN dead_letter AND json_type(e) = 'VARCHAR' THEN e ->> '$' END AS error
FROM f
