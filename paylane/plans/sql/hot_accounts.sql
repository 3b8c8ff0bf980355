-- The ten accounts with the most payments and their share of all payments.
WITH a AS (
    SELECT type, routing_number, account_number, count(*) AS payments,
           sum(CASE WHEN (lower(CAST(amount AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE amount END) AS amount
    FROM payments WHERE account_number IS NOT NULL GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY payments DESC, type NULLS LAST, routing_number NULLS LAST,
                                      account_number NULLS LAST) AS INTEGER) AS rank,
       type, routing_number, account_number, payments,
       payments * 100.0 / (SELECT count(*) FROM payments) AS share_pct, amount
FROM a ORDER BY payments DESC, type NULLS LAST, routing_number NULLS LAST, account_number NULLS LAST LIMIT 10
