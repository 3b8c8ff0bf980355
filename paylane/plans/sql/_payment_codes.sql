-- Defaulted payments with one code list per rule set.
SELECT *,
    [CASE WHEN payment_id IS NULL THEN 'payment_id:missing' END,
     CASE WHEN amount IS NULL THEN 'amount:missing' END,
     CASE WHEN amount <= 0 OR (lower(CAST(amount AS VARCHAR)) IN ('nan', '-nan')) THEN 'amount:not_positive' END] AS common_codes,
    [CASE WHEN currency IS NULL THEN 'currency:missing' END,
     CASE WHEN type = 'CRYPTO' AND NOT length(currency) BETWEEN 3 AND 10 THEN 'currency:length'
          WHEN type <> 'CRYPTO' AND length(currency) <> 3 THEN 'currency:length' END] AS currency_codes,
    CASE type
      WHEN 'SWIFT' THEN [CASE WHEN swift_code IS NULL THEN 'swift_code:missing' END,
                         CASE WHEN sender_bic IS NULL THEN 'sender_bic:missing' END,
                         CASE WHEN receiver_bic IS NULL THEN 'receiver_bic:missing' END]
      WHEN 'ACH' THEN [CASE WHEN routing_number IS NULL THEN 'routing_number:missing' END,
                       CASE WHEN account_number IS NULL THEN 'account_number:missing' END,
                       CASE WHEN sec_code IS NULL THEN 'sec_code:missing' END,
                       CASE WHEN len(list_filter(addenda_records, lambda x: x IS NULL)) > 0 THEN 'addenda_records:type' END]
      WHEN 'WIRE' THEN [CASE WHEN routing_number IS NULL THEN 'routing_number:missing' END,
                        CASE WHEN account_number IS NULL THEN 'account_number:missing' END,
                        CASE WHEN bank_name IS NULL THEN 'bank_name:missing' END]
      WHEN 'SEPA' THEN [CASE WHEN iban IS NULL THEN 'iban:missing' END,
                        CASE WHEN bic IS NULL THEN 'bic:missing' END,
                        CASE WHEN sepa_type IS NULL THEN 'sepa_type:missing' END]
      WHEN 'RTP' THEN [CASE WHEN clearing_system IS NULL THEN 'clearing_system:missing' END,
                       CASE WHEN priority IS NULL THEN 'priority:missing' END,
                       CASE WHEN settlement_method IS NULL THEN 'settlement_method:missing' END]
      WHEN 'CRYPTO' THEN [CASE WHEN network IS NULL THEN 'network:missing' END,
                          CASE WHEN wallet_address IS NULL THEN 'wallet_address:missing' END]
      WHEN 'CARD' THEN [CASE WHEN card_number IS NULL THEN 'card_number:missing' END,
                        CASE WHEN expiry_month IS NULL THEN 'expiry_month:missing' END,
                        CASE WHEN expiry_year IS NULL THEN 'expiry_year:missing' END,
                        CASE WHEN cvv IS NULL THEN 'cvv:missing' END,
                        CASE WHEN card_type IS NULL THEN 'card_type:missing' END,
                        CASE WHEN card_holder IS NULL THEN 'card_holder:missing' END,
                        CASE WHEN billing_address IS NULL THEN 'billing_address:missing' END,
                        CASE WHEN NOT length(card_number) BETWEEN 15 AND 16 THEN 'card_number:length' END,
                        CASE WHEN NOT length(cvv) BETWEEN 3 AND 4 THEN 'cvv:length' END,
                        CASE WHEN NOT expiry_month BETWEEN 1 AND 12 THEN 'expiry_month:range' END,
                        CASE WHEN expiry_year < 2024 THEN 'expiry_year:range' END,
                        CASE WHEN card_type NOT IN ('VISA', 'MASTERCARD', 'AMEX') THEN 'card_type:value' END]
    END AS type_codes,
    coalesce(type IN ('SWIFT', 'ACH', 'SEPA', 'WIRE', 'CRYPTO', 'RTP', 'CARD'), false) AS known_type
FROM ({{_defaulted_payments}})
