-- Payments with whether they meet the relational store's column limits.
SELECT *,
    coalesce(payment_id IS NOT NULL AND length(payment_id) <= 255
      AND type IS NOT NULL AND length(type) <= 50
      AND currency IS NOT NULL AND length(currency) <= 10
      AND length(coalesce(status, 'pending')) <= 50
      AND amount IS NOT NULL AND NOT (lower(CAST(amount AS VARCHAR)) IN ('nan', '-nan')) AND abs(amount) < 1e30
      AND abs(TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(38, 2))) < 1e18, false) AS fits
FROM payments
