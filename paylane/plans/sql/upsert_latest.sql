-- Current value of each key: the write with the highest seq.
SELECT key, value, seq, written_at FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS k FROM kv_entries
) WHERE k = 1
