-- Every payment column plus its routing decision, by exact type, strict
-- amount thresholds (absent and NaN count as 0) and upper-cased crypto currency.
WITH p AS (
    SELECT *, CASE WHEN amount IS NULL OR (lower(CAST(amount AS VARCHAR)) IN ('nan', '-nan')) THEN 0 ELSE amount END AS amt
    FROM payments
), labelled AS (
    SELECT *,
        CASE
            WHEN payment_id IS NULL AND NOT coalesce(type = 'RTP' AND amt > 100000, false) THEN 'error'
            WHEN type = 'SWIFT' THEN CASE WHEN amt > 1000000 THEN 'high-value-swift' ELSE 'normal-swift' END
            WHEN type = 'ACH' THEN CASE WHEN amt > 25000 THEN 'high-value-ach' ELSE 'normal-ach' END
            WHEN type = 'SEPA' THEN CASE WHEN amt > 50000 THEN 'high-value-sepa' ELSE 'normal-sepa' END
            WHEN type = 'WIRE' THEN CASE WHEN amt > 100000 THEN 'high-value-wire' ELSE 'normal-wire' END
            WHEN type = 'CRYPTO' THEN CASE WHEN upper(currency) IN ('BTC', 'ETH') THEN 'major-crypto' ELSE 'alt-crypto' END
            WHEN type = 'RTP' THEN CASE WHEN amt > 100000 THEN 'rejected-rtp' ELSE 'normal-rtp' END
            WHEN type = 'CARD' THEN 'card'
            ELSE 'unknown'
        END AS route
    FROM p
)
SELECT * EXCLUDE (amt),
    CASE
        WHEN route LIKE 'high-value-%' THEN 'high-value-payments'
        WHEN route IN ('normal-swift', 'normal-ach', 'normal-sepa', 'normal-wire') THEN 'normal-payments'
        WHEN route = 'major-crypto' THEN 'major-crypto-payments'
        WHEN route = 'alt-crypto' THEN 'alt-crypto-payments'
        WHEN route = 'normal-rtp' THEN 'rtp-payments'
        WHEN route = 'card' THEN 'card-payments'
        WHEN route = 'unknown' THEN 'unknown-payments'
        WHEN route = 'error' THEN 'error-payments'
    END AS topic,
    CASE route WHEN 'rejected-rtp' THEN 'rejected' WHEN 'unknown' THEN 'unknown'
               WHEN 'error' THEN 'error' ELSE 'processing' END AS route_status,
    CASE WHEN route = 'rejected-rtp' THEN 'Amount exceeds RTP limit' END AS reason
FROM labelled
