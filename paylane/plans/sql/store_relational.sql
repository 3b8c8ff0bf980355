-- Relational insert outcome of every payment routed to the relational store (run time 2026-03-09).
WITH p AS (
    SELECT * FROM ({{_relational_fit}})
    WHERE NOT coalesce(database IN ('mongodb', 'redis'), false)
), k AS (
    SELECT *, CASE WHEN fits THEN row_number() OVER (PARTITION BY payment_id, fits ORDER BY seq) END AS k FROM p
), s AS (SELECT DISTINCT payment_id FROM payment_rows)
SELECT k.seq, k.payment_id, k.type,
       CASE WHEN k.amount IS NULL OR (lower(CAST(k.amount AS VARCHAR)) IN ('nan', '-nan', 'inf', '-inf')) THEN NULL
            ELSE TRY_CAST(TRY_CAST(CAST(k.amount AS VARCHAR) AS DECIMAL(38, 2)) AS DECIMAL(20, 2)) END AS amount,
       k.currency, coalesce(k.status, 'pending') AS status,
       coalesce(k.created_at, TIMESTAMP '2026-03-09 00:00:00') AS created_at,
       coalesce(k.metadata, '{}') AS metadata,
       CASE type WHEN 'SWIFT' THEN '{' || array_to_string(list_filter([CASE WHEN swift_code IS NOT NULL THEN '"swift_code":' || CAST(to_json(swift_code) AS VARCHAR) END, CASE WHEN sender_bic IS NOT NULL THEN '"sender_bic":' || CAST(to_json(sender_bic) AS VARCHAR) END, CASE WHEN receiver_bic IS NOT NULL THEN '"receiver_bic":' || CAST(to_json(receiver_bic) AS VARCHAR) END, CASE WHEN correspondent_bank IS NOT NULL THEN '"correspondent_bank":' || CAST(to_json(correspondent_bank) AS VARCHAR) END, CASE WHEN message_type IS NOT NULL THEN '"message_type":' || CAST(to_json(message_type) AS VARCHAR) END, CASE WHEN settlement_method IS NOT NULL THEN '"settlement_method":' || CAST(to_json(settlement_method) AS VARCHAR) END], lambda x: x IS NOT NULL), ',') || '}' WHEN 'ACH' THEN '{' || array_to_string(list_filter([CASE WHEN routing_number IS NOT NULL THEN '"routing_number":' || CAST(to_json(routing_number) AS VARCHAR) END, CASE WHEN account_number IS NOT NULL THEN '"account_number":' || CAST(to_json(account_number) AS VARCHAR) END, CASE WHEN sec_code IS NOT NULL THEN '"sec_code":' || CAST(to_json(sec_code) AS VARCHAR) END, CASE WHEN addenda_records IS NOT NULL THEN '"addenda_records":' || CAST(to_json(addenda_records) AS VARCHAR) END, CASE WHEN batch_number IS NOT NULL THEN '"batch_number":' || CAST(to_json(batch_number) AS VARCHAR) END, CASE WHEN company_entry_description IS NOT NULL THEN '"company_entry_description":' || CAST(to_json(company_entry_description) AS VARCHAR) END], lambda x: x IS NOT NULL), ',') || '}' WHEN 'SEPA' THEN '{' || array_to_string(list_filter([CASE WHEN iban IS NOT NULL THEN '"iban":' || CAST(to_json(iban) AS VARCHAR) END, CASE WHEN bic IS NOT NULL THEN '"bic":' || CAST(to_json(bic) AS VARCHAR) END, CASE WHEN sepa_type IS NOT NULL THEN '"sepa_type":' || CAST(to_json(sepa_type) AS VARCHAR) END, CASE WHEN mandate_reference IS NOT NULL THEN '"mandate_reference":' || CAST(to_json(mandate_reference) AS VARCHAR) END, CASE WHEN creditor_id IS NOT NULL THEN '"creditor_id":' || CAST(to_json(creditor_id) AS VARCHAR) END, CASE WHEN batch_booking IS NOT NULL THEN '"batch_booking":' || CAST(to_json(batch_booking) AS VARCHAR) END], lambda x: x IS NOT NULL), ',') || '}' WHEN 'WIRE' THEN '{' || array_to_string(list_filter([CASE WHEN routing_number IS NOT NULL THEN '"routing_number":' || CAST(to_json(routing_number) AS VARCHAR) END, CASE WHEN account_number IS NOT NULL THEN '"account_number":' || CAST(to_json(account_number) AS VARCHAR) END, CASE WHEN bank_name IS NOT NULL THEN '"bank_name":' || CAST(to_json(bank_name) AS VARCHAR) END, CASE WHEN intermediary_bank IS NOT NULL THEN '"intermediary_bank":' || CAST(to_json(intermediary_bank) AS VARCHAR) END, CASE WHEN beneficiary_name IS NOT NULL THEN '"beneficiary_name":' || CAST(to_json(beneficiary_name) AS VARCHAR) END, CASE WHEN reference_number IS NOT NULL THEN '"reference_number":' || CAST(to_json(reference_number) AS VARCHAR) END], lambda x: x IS NOT NULL), ',') || '}' WHEN 'CRYPTO' THEN '{' || array_to_string(list_filter([CASE WHEN network IS NOT NULL THEN '"network":' || CAST(to_json(network) AS VARCHAR) END, CASE WHEN wallet_address IS NOT NULL THEN '"wallet_address":' || CAST(to_json(wallet_address) AS VARCHAR) END, CASE WHEN gas_fee IS NOT NULL THEN '"gas_fee":' || CAST(to_json(gas_fee) AS VARCHAR) END, CASE WHEN confirmation_blocks IS NOT NULL THEN '"confirmation_blocks":' || CAST(to_json(confirmation_blocks) AS VARCHAR) END], lambda x: x IS NOT NULL), ',') || '}' WHEN 'RTP' THEN '{' || array_to_string(list_filter([CASE WHEN clearing_system IS NOT NULL THEN '"clearing_system":' || CAST(to_json(clearing_system) AS VARCHAR) END, CASE WHEN priority IS NOT NULL THEN '"priority":' || CAST(to_json(priority) AS VARCHAR) END, CASE WHEN purpose_code IS NOT NULL THEN '"purpose_code":' || CAST(to_json(purpose_code) AS VARCHAR) END, CASE WHEN settlement_method IS NOT NULL THEN '"settlement_method":' || CAST(to_json(settlement_method) AS VARCHAR) END], lambda x: x IS NOT NULL), ',') || '}' WHEN 'CARD' THEN '{' || array_to_string(list_filter([CASE WHEN expiry_month IS NOT NULL THEN '"expiry_month":' || CAST(to_json(expiry_month) AS VARCHAR) END, CASE WHEN expiry_year IS NOT NULL THEN '"expiry_year":' || CAST(to_json(expiry_year) AS VARCHAR) END, CASE WHEN card_type IS NOT NULL THEN '"card_type":' || CAST(to_json(card_type) AS VARCHAR) END, CASE WHEN card_holder IS NOT NULL THEN '"card_holder":' || CAST(to_json(card_holder) AS VARCHAR) END, CASE WHEN billing_address IS NOT NULL THEN '"billing_address":' || CAST(to_json(billing_address) AS VARCHAR) END], lambda x: x IS NOT NULL), ',') || '}' ELSE '{}' END AS data,
       k.fits AND s.payment_id IS NULL AND k.k = 1 AS accepted,
       CASE WHEN NOT k.fits THEN 'constraint' WHEN s.payment_id IS NOT NULL OR k.k > 1 THEN 'duplicate' END AS reason
FROM k LEFT JOIN s ON k.payment_id = s.payment_id
