-- The feed parsed, defaulted and validated: one row per feed row with its sorted error codes
-- (run time 2026-03-09 00:00 UTC).
WITH f AS (
    SELECT seq, body, regexp_replace(body, '([:\[,]\s*)(-?(NaN|Infinity))(\s*[,\]}])', '\1"__nf__\2"\4', 'g') AS j FROM payment_feed
), o AS (
    SELECT seq, CASE WHEN ltrim(body) LIKE '{%' AND json_valid(j) AND json_type(CAST(j AS JSON)) = 'OBJECT'
                     THEN CAST(j AS JSON) END AS d
    FROM f
), t AS (
    SELECT seq, d, CASE WHEN json_type(d -> 'type') = 'VARCHAR' THEN d ->> 'type' END AS tt FROM o
), r AS (
    SELECT seq, d IS NOT NULL AS parsed,
        CASE WHEN true THEN CASE WHEN json_type(d -> 'payment_id') = 'VARCHAR' AND NOT starts_with((d ->> 'payment_id'), '__nf__') THEN (d ->> 'payment_id') END END AS v_payment_id,
        CASE WHEN true THEN json_type(d -> 'payment_id') END AS k_payment_id,
        CASE WHEN true THEN CASE WHEN json_type(d -> 'type') = 'VARCHAR' AND NOT starts_with((d ->> 'type'), '__nf__') THEN (d ->> 'type') END END AS v_type,
        CASE WHEN true THEN json_type(d -> 'type') END AS k_type,
        CASE WHEN true THEN CASE WHEN json_type(d -> 'amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN TRY_CAST((d ->> 'amount') AS DOUBLE) WHEN json_type(d -> 'amount') = 'VARCHAR' AND starts_with((d ->> 'amount'), '__nf__') THEN TRY_CAST(substr((d ->> 'amount'), 7) AS DOUBLE) WHEN json_type(d -> 'amount') = 'VARCHAR' AND (regexp_matches((d ->> 'amount'), '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$') OR regexp_matches((d ->> 'amount'), '^\s*[+-]?(NaN|nan|Infinity|inf|infinity)\s*$')) THEN TRY_CAST(trim((d ->> 'amount')) AS DOUBLE) END END AS v_amount,
        CASE WHEN true THEN json_type(d -> 'amount') END AS k_amount,
        CASE WHEN true THEN CASE WHEN json_type(d -> 'currency') = 'VARCHAR' AND NOT starts_with((d ->> 'currency'), '__nf__') THEN (d ->> 'currency') END END AS v_currency,
        CASE WHEN true THEN json_type(d -> 'currency') END AS k_currency,
        CASE WHEN true THEN coalesce(CASE WHEN regexp_matches(CASE WHEN json_type(d -> 'created_at') = 'VARCHAR' THEN (d ->> 'created_at') END, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$') THEN CAST(TRY_CAST(CASE WHEN json_type(d -> 'created_at') = 'VARCHAR' THEN (d ->> 'created_at') END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END, CASE WHEN json_type(d -> 'created_at') = 'VARCHAR' THEN CASE WHEN regexp_matches((d ->> 'created_at'), '^-?\d+(\.\d+)?$') THEN CAST(to_timestamp(CASE WHEN abs(TRY_CAST((d ->> 'created_at') AS DOUBLE)) > 2e10 THEN TRY_CAST((d ->> 'created_at') AS DOUBLE) / 1e3 ELSE TRY_CAST((d ->> 'created_at') AS DOUBLE) END) AT TIME ZONE 'UTC' AS TIMESTAMP) END END, CASE WHEN json_type(d -> 'created_at') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CASE WHEN regexp_matches((d ->> 'created_at'), '^-?\d+(\.\d+)?$') THEN CAST(to_timestamp(CASE WHEN abs(TRY_CAST((d ->> 'created_at') AS DOUBLE)) > 2e10 THEN TRY_CAST((d ->> 'created_at') AS DOUBLE) / 1e3 ELSE TRY_CAST((d ->> 'created_at') AS DOUBLE) END) AT TIME ZONE 'UTC' AS TIMESTAMP) END END) END AS v_created_at,
        CASE WHEN true THEN json_type(d -> 'created_at') END AS k_created_at,
        CASE WHEN true THEN CASE WHEN json_type(d -> 'status') = 'VARCHAR' AND NOT starts_with((d ->> 'status'), '__nf__') THEN (d ->> 'status') END END AS v_status,
        CASE WHEN true THEN json_type(d -> 'status') END AS k_status,
        CASE WHEN true THEN CASE WHEN json_type(d -> 'metadata') = 'OBJECT' THEN (d ->> 'metadata') END END AS v_metadata,
        CASE WHEN true THEN json_type(d -> 'metadata') END AS k_metadata,
        CASE WHEN coalesce(tt IN ('SWIFT'), false) THEN CASE WHEN json_type(d -> 'swift_code') = 'VARCHAR' AND NOT starts_with((d ->> 'swift_code'), '__nf__') THEN (d ->> 'swift_code') END END AS v_swift_code,
        CASE WHEN coalesce(tt IN ('SWIFT'), false) THEN json_type(d -> 'swift_code') END AS k_swift_code,
        CASE WHEN coalesce(tt IN ('SWIFT'), false) THEN CASE WHEN json_type(d -> 'sender_bic') = 'VARCHAR' AND NOT starts_with((d ->> 'sender_bic'), '__nf__') THEN (d ->> 'sender_bic') END END AS v_sender_bic,
        CASE WHEN coalesce(tt IN ('SWIFT'), false) THEN json_type(d -> 'sender_bic') END AS k_sender_bic,
        CASE WHEN coalesce(tt IN ('SWIFT'), false) THEN CASE WHEN json_type(d -> 'receiver_bic') = 'VARCHAR' AND NOT starts_with((d ->> 'receiver_bic'), '__nf__') THEN (d ->> 'receiver_bic') END END AS v_receiver_bic,
        CASE WHEN coalesce(tt IN ('SWIFT'), false) THEN json_type(d -> 'receiver_bic') END AS k_receiver_bic,
        CASE WHEN coalesce(tt IN ('SWIFT'), false) THEN CASE WHEN json_type(d -> 'correspondent_bank') = 'VARCHAR' AND NOT starts_with((d ->> 'correspondent_bank'), '__nf__') THEN (d ->> 'correspondent_bank') END END AS v_correspondent_bank,
        CASE WHEN coalesce(tt IN ('SWIFT'), false) THEN json_type(d -> 'correspondent_bank') END AS k_correspondent_bank,
        CASE WHEN coalesce(tt IN ('SWIFT'), false) THEN CASE WHEN json_type(d -> 'message_type') = 'VARCHAR' AND NOT starts_with((d ->> 'message_type'), '__nf__') THEN (d ->> 'message_type') END END AS v_message_type,
        CASE WHEN coalesce(tt IN ('SWIFT'), false) THEN json_type(d -> 'message_type') END AS k_message_type,
        CASE WHEN coalesce(tt IN ('SWIFT', 'RTP'), false) THEN CASE WHEN json_type(d -> 'settlement_method') = 'VARCHAR' AND NOT starts_with((d ->> 'settlement_method'), '__nf__') THEN (d ->> 'settlement_method') END END AS v_settlement_method,
        CASE WHEN coalesce(tt IN ('SWIFT', 'RTP'), false) THEN json_type(d -> 'settlement_method') END AS k_settlement_method,
        CASE WHEN coalesce(tt IN ('ACH', 'WIRE'), false) THEN CASE WHEN json_type(d -> 'routing_number') = 'VARCHAR' AND NOT starts_with((d ->> 'routing_number'), '__nf__') THEN (d ->> 'routing_number') END END AS v_routing_number,
        CASE WHEN coalesce(tt IN ('ACH', 'WIRE'), false) THEN json_type(d -> 'routing_number') END AS k_routing_number,
        CASE WHEN coalesce(tt IN ('ACH', 'WIRE'), false) THEN CASE WHEN json_type(d -> 'account_number') = 'VARCHAR' AND NOT starts_with((d ->> 'account_number'), '__nf__') THEN (d ->> 'account_number') END END AS v_account_number,
        CASE WHEN coalesce(tt IN ('ACH', 'WIRE'), false) THEN json_type(d -> 'account_number') END AS k_account_number,
        CASE WHEN coalesce(tt IN ('ACH'), false) THEN CASE WHEN json_type(d -> 'sec_code') = 'VARCHAR' AND NOT starts_with((d ->> 'sec_code'), '__nf__') THEN (d ->> 'sec_code') END END AS v_sec_code,
        CASE WHEN coalesce(tt IN ('ACH'), false) THEN json_type(d -> 'sec_code') END AS k_sec_code,
        CASE WHEN coalesce(tt IN ('ACH'), false) THEN CASE WHEN json_type(d -> 'addenda_records') = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(d, '$.addenda_records[*]'), lambda e: json_type(e) IN ('VARCHAR', 'NULL'))), true) THEN list_transform(json_extract(d, '$.addenda_records[*]'), lambda e: e ->> '$') END END AS v_addenda_records,
        CASE WHEN coalesce(tt IN ('ACH'), false) THEN json_type(d -> 'addenda_records') END AS k_addenda_records,
        CASE WHEN coalesce(tt IN ('ACH'), false) THEN CASE WHEN json_type(d -> 'batch_number') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') AND TRY_CAST((d ->> 'batch_number') AS DOUBLE) = floor(TRY_CAST((d ->> 'batch_number') AS DOUBLE)) THEN TRY_CAST(TRY_CAST((d ->> 'batch_number') AS DECIMAL(38,6)) AS BIGINT) WHEN json_type(d -> 'batch_number') = 'VARCHAR' AND regexp_matches((d ->> 'batch_number'), '^\s*[+-]?\d+\s*$') THEN TRY_CAST(trim((d ->> 'batch_number')) AS BIGINT) END END AS v_batch_number,
        CASE WHEN coalesce(tt IN ('ACH'), false) THEN json_type(d -> 'batch_number') END AS k_batch_number,
        CASE WHEN coalesce(tt IN ('ACH'), false) THEN CASE WHEN json_type(d -> 'company_entry_description') = 'VARCHAR' AND NOT starts_with((d ->> 'company_entry_description'), '__nf__') THEN (d ->> 'company_entry_description') END END AS v_company_entry_description,
        CASE WHEN coalesce(tt IN ('ACH'), false) THEN json_type(d -> 'company_entry_description') END AS k_company_entry_description,
        CASE WHEN coalesce(tt IN ('WIRE'), false) THEN CASE WHEN json_type(d -> 'bank_name') = 'VARCHAR' AND NOT starts_with((d ->> 'bank_name'), '__nf__') THEN (d ->> 'bank_name') END END AS v_bank_name,
        CASE WHEN coalesce(tt IN ('WIRE'), false) THEN json_type(d -> 'bank_name') END AS k_bank_name,
        CASE WHEN coalesce(tt IN ('WIRE'), false) THEN CASE WHEN json_type(d -> 'intermediary_bank') = 'VARCHAR' AND NOT starts_with((d ->> 'intermediary_bank'), '__nf__') THEN (d ->> 'intermediary_bank') END END AS v_intermediary_bank,
        CASE WHEN coalesce(tt IN ('WIRE'), false) THEN json_type(d -> 'intermediary_bank') END AS k_intermediary_bank,
        CASE WHEN coalesce(tt IN ('WIRE'), false) THEN CASE WHEN json_type(d -> 'beneficiary_name') = 'VARCHAR' AND NOT starts_with((d ->> 'beneficiary_name'), '__nf__') THEN (d ->> 'beneficiary_name') END END AS v_beneficiary_name,
        CASE WHEN coalesce(tt IN ('WIRE'), false) THEN json_type(d -> 'beneficiary_name') END AS k_beneficiary_name,
        CASE WHEN coalesce(tt IN ('WIRE'), false) THEN CASE WHEN json_type(d -> 'reference_number') = 'VARCHAR' AND NOT starts_with((d ->> 'reference_number'), '__nf__') THEN (d ->> 'reference_number') END END AS v_reference_number,
        CASE WHEN coalesce(tt IN ('WIRE'), false) THEN json_type(d -> 'reference_number') END AS k_reference_number,
        CASE WHEN coalesce(tt IN ('SEPA'), false) THEN CASE WHEN json_type(d -> 'iban') = 'VARCHAR' AND NOT starts_with((d ->> 'iban'), '__nf__') THEN (d ->> 'iban') END END AS v_iban,
        CASE WHEN coalesce(tt IN ('SEPA'), false) THEN json_type(d -> 'iban') END AS k_iban,
        CASE WHEN coalesce(tt IN ('SEPA'), false) THEN CASE WHEN json_type(d -> 'bic') = 'VARCHAR' AND NOT starts_with((d ->> 'bic'), '__nf__') THEN (d ->> 'bic') END END AS v_bic,
        CASE WHEN coalesce(tt IN ('SEPA'), false) THEN json_type(d -> 'bic') END AS k_bic,
        CASE WHEN coalesce(tt IN ('SEPA'), false) THEN CASE WHEN json_type(d -> 'sepa_type') = 'VARCHAR' AND NOT starts_with((d ->> 'sepa_type'), '__nf__') THEN (d ->> 'sepa_type') END END AS v_sepa_type,
        CASE WHEN coalesce(tt IN ('SEPA'), false) THEN json_type(d -> 'sepa_type') END AS k_sepa_type,
        CASE WHEN coalesce(tt IN ('SEPA'), false) THEN CASE WHEN json_type(d -> 'mandate_reference') = 'VARCHAR' AND NOT starts_with((d ->> 'mandate_reference'), '__nf__') THEN (d ->> 'mandate_reference') END END AS v_mandate_reference,
        CASE WHEN coalesce(tt IN ('SEPA'), false) THEN json_type(d -> 'mandate_reference') END AS k_mandate_reference,
        CASE WHEN coalesce(tt IN ('SEPA'), false) THEN CASE WHEN json_type(d -> 'creditor_id') = 'VARCHAR' AND NOT starts_with((d ->> 'creditor_id'), '__nf__') THEN (d ->> 'creditor_id') END END AS v_creditor_id,
        CASE WHEN coalesce(tt IN ('SEPA'), false) THEN json_type(d -> 'creditor_id') END AS k_creditor_id,
        CASE WHEN coalesce(tt IN ('SEPA'), false) THEN CASE WHEN json_type(d -> 'batch_booking') = 'BOOLEAN' THEN TRY_CAST((d ->> 'batch_booking') AS BOOLEAN) WHEN json_type(d -> 'batch_booking') = 'VARCHAR' AND lower(trim((d ->> 'batch_booking'))) IN ('1', 'on', 't', 'true', 'y', 'yes') THEN true WHEN json_type(d -> 'batch_booking') = 'VARCHAR' AND lower(trim((d ->> 'batch_booking'))) IN ('0', 'off', 'f', 'false', 'n', 'no') THEN false WHEN json_type(d -> 'batch_booking') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') AND TRY_CAST((d ->> 'batch_booking') AS DOUBLE) = 1 THEN true WHEN json_type(d -> 'batch_booking') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') AND TRY_CAST((d ->> 'batch_booking') AS DOUBLE) = 0 THEN false END END AS v_batch_booking,
        CASE WHEN coalesce(tt IN ('SEPA'), false) THEN json_type(d -> 'batch_booking') END AS k_batch_booking,
        CASE WHEN coalesce(tt IN ('RTP'), false) THEN CASE WHEN json_type(d -> 'clearing_system') = 'VARCHAR' AND NOT starts_with((d ->> 'clearing_system'), '__nf__') THEN (d ->> 'clearing_system') END END AS v_clearing_system,
        CASE WHEN coalesce(tt IN ('RTP'), false) THEN json_type(d -> 'clearing_system') END AS k_clearing_system,
        CASE WHEN coalesce(tt IN ('RTP'), false) THEN CASE WHEN json_type(d -> 'priority') = 'VARCHAR' AND NOT starts_with((d ->> 'priority'), '__nf__') THEN (d ->> 'priority') END END AS v_priority,
        CASE WHEN coalesce(tt IN ('RTP'), false) THEN json_type(d -> 'priority') END AS k_priority,
        CASE WHEN coalesce(tt IN ('RTP'), false) THEN CASE WHEN json_type(d -> 'purpose_code') = 'VARCHAR' AND NOT starts_with((d ->> 'purpose_code'), '__nf__') THEN (d ->> 'purpose_code') END END AS v_purpose_code,
        CASE WHEN coalesce(tt IN ('RTP'), false) THEN json_type(d -> 'purpose_code') END AS k_purpose_code,
        CASE WHEN coalesce(tt IN ('CRYPTO'), false) THEN CASE WHEN json_type(d -> 'network') = 'VARCHAR' AND NOT starts_with((d ->> 'network'), '__nf__') THEN (d ->> 'network') END END AS v_network,
        CASE WHEN coalesce(tt IN ('CRYPTO'), false) THEN json_type(d -> 'network') END AS k_network,
        CASE WHEN coalesce(tt IN ('CRYPTO'), false) THEN CASE WHEN json_type(d -> 'wallet_address') = 'VARCHAR' AND NOT starts_with((d ->> 'wallet_address'), '__nf__') THEN (d ->> 'wallet_address') END END AS v_wallet_address,
        CASE WHEN coalesce(tt IN ('CRYPTO'), false) THEN json_type(d -> 'wallet_address') END AS k_wallet_address,
        CASE WHEN coalesce(tt IN ('CRYPTO'), false) THEN CASE WHEN json_type(d -> 'gas_fee') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN TRY_CAST((d ->> 'gas_fee') AS DOUBLE) WHEN json_type(d -> 'gas_fee') = 'VARCHAR' AND starts_with((d ->> 'gas_fee'), '__nf__') THEN TRY_CAST(substr((d ->> 'gas_fee'), 7) AS DOUBLE) WHEN json_type(d -> 'gas_fee') = 'VARCHAR' AND (regexp_matches((d ->> 'gas_fee'), '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$') OR regexp_matches((d ->> 'gas_fee'), '^\s*[+-]?(NaN|nan|Infinity|inf|infinity)\s*$')) THEN TRY_CAST(trim((d ->> 'gas_fee')) AS DOUBLE) END END AS v_gas_fee,
        CASE WHEN coalesce(tt IN ('CRYPTO'), false) THEN json_type(d -> 'gas_fee') END AS k_gas_fee,
        CASE WHEN coalesce(tt IN ('CRYPTO'), false) THEN CASE WHEN json_type(d -> 'confirmation_blocks') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') AND TRY_CAST((d ->> 'confirmation_blocks') AS DOUBLE) = floor(TRY_CAST((d ->> 'confirmation_blocks') AS DOUBLE)) THEN TRY_CAST(TRY_CAST((d ->> 'confirmation_blocks') AS DECIMAL(38,6)) AS BIGINT) WHEN json_type(d -> 'confirmation_blocks') = 'VARCHAR' AND regexp_matches((d ->> 'confirmation_blocks'), '^\s*[+-]?\d+\s*$') THEN TRY_CAST(trim((d ->> 'confirmation_blocks')) AS BIGINT) END END AS v_confirmation_blocks,
        CASE WHEN coalesce(tt IN ('CRYPTO'), false) THEN json_type(d -> 'confirmation_blocks') END AS k_confirmation_blocks,
        CASE WHEN coalesce(tt IN ('CARD'), false) THEN CASE WHEN json_type(d -> 'card_number') = 'VARCHAR' AND NOT starts_with((d ->> 'card_number'), '__nf__') THEN (d ->> 'card_number') END END AS v_card_number,
        CASE WHEN coalesce(tt IN ('CARD'), false) THEN json_type(d -> 'card_number') END AS k_card_number,
        CASE WHEN coalesce(tt IN ('CARD'), false) THEN CASE WHEN json_type(d -> 'expiry_month') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') AND TRY_CAST((d ->> 'expiry_month') AS DOUBLE) = floor(TRY_CAST((d ->> 'expiry_month') AS DOUBLE)) THEN TRY_CAST(TRY_CAST((d ->> 'expiry_month') AS DECIMAL(38,6)) AS BIGINT) WHEN json_type(d -> 'expiry_month') = 'VARCHAR' AND regexp_matches((d ->> 'expiry_month'), '^\s*[+-]?\d+\s*$') THEN TRY_CAST(trim((d ->> 'expiry_month')) AS BIGINT) END END AS v_expiry_month,
        CASE WHEN coalesce(tt IN ('CARD'), false) THEN json_type(d -> 'expiry_month') END AS k_expiry_month,
        CASE WHEN coalesce(tt IN ('CARD'), false) THEN CASE WHEN json_type(d -> 'expiry_year') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') AND TRY_CAST((d ->> 'expiry_year') AS DOUBLE) = floor(TRY_CAST((d ->> 'expiry_year') AS DOUBLE)) THEN TRY_CAST(TRY_CAST((d ->> 'expiry_year') AS DECIMAL(38,6)) AS BIGINT) WHEN json_type(d -> 'expiry_year') = 'VARCHAR' AND regexp_matches((d ->> 'expiry_year'), '^\s*[+-]?\d+\s*$') THEN TRY_CAST(trim((d ->> 'expiry_year')) AS BIGINT) END END AS v_expiry_year,
        CASE WHEN coalesce(tt IN ('CARD'), false) THEN json_type(d -> 'expiry_year') END AS k_expiry_year,
        CASE WHEN coalesce(tt IN ('CARD'), false) THEN CASE WHEN json_type(d -> 'cvv') = 'VARCHAR' AND NOT starts_with((d ->> 'cvv'), '__nf__') THEN (d ->> 'cvv') END END AS v_cvv,
        CASE WHEN coalesce(tt IN ('CARD'), false) THEN json_type(d -> 'cvv') END AS k_cvv,
        CASE WHEN coalesce(tt IN ('CARD'), false) THEN CASE WHEN json_type(d -> 'card_type') = 'VARCHAR' AND NOT starts_with((d ->> 'card_type'), '__nf__') THEN (d ->> 'card_type') END END AS v_card_type,
        CASE WHEN coalesce(tt IN ('CARD'), false) THEN json_type(d -> 'card_type') END AS k_card_type,
        CASE WHEN coalesce(tt IN ('CARD'), false) THEN CASE WHEN json_type(d -> 'card_holder') = 'VARCHAR' AND NOT starts_with((d ->> 'card_holder'), '__nf__') THEN (d ->> 'card_holder') END END AS v_card_holder,
        CASE WHEN coalesce(tt IN ('CARD'), false) THEN json_type(d -> 'card_holder') END AS k_card_holder,
        CASE WHEN coalesce(tt IN ('CARD'), false) THEN CASE WHEN json_type(d -> 'billing_address') = 'VARCHAR' AND NOT starts_with((d ->> 'billing_address'), '__nf__') THEN (d ->> 'billing_address') END END AS v_billing_address,
        CASE WHEN coalesce(tt IN ('CARD'), false) THEN json_type(d -> 'billing_address') END AS k_billing_address,
        CASE WHEN true THEN CASE WHEN json_type(d -> 'database') = 'VARCHAR' AND NOT starts_with((d ->> 'database'), '__nf__') THEN (d ->> 'database') END END AS v_database,
        CASE WHEN true THEN json_type(d -> 'database') END AS k_database
    FROM t
), c AS (
    SELECT *, list_sort(list_distinct([
        CASE WHEN k_payment_id = 'NULL' AND NOT false THEN 'payment_id:null' END,
        CASE WHEN k_amount = 'NULL' AND NOT false THEN 'amount:null' END,
        CASE WHEN k_currency = 'NULL' AND NOT false THEN 'currency:null' END,
        CASE WHEN k_created_at = 'NULL' AND NOT false THEN 'created_at:null' END,
        CASE WHEN k_status = 'NULL' AND NOT false THEN 'status:null' END,
        CASE WHEN k_metadata = 'NULL' AND NOT false THEN 'metadata:null' END,
        CASE WHEN k_swift_code = 'NULL' AND NOT false THEN 'swift_code:null' END,
        CASE WHEN k_sender_bic = 'NULL' AND NOT false THEN 'sender_bic:null' END,
        CASE WHEN k_receiver_bic = 'NULL' AND NOT false THEN 'receiver_bic:null' END,
        CASE WHEN k_correspondent_bank = 'NULL' AND NOT coalesce(v_type IN ('SWIFT'), false) THEN 'correspondent_bank:null' END,
        CASE WHEN k_message_type = 'NULL' AND NOT coalesce(v_type IN ('SWIFT'), false) THEN 'message_type:null' END,
        CASE WHEN k_settlement_method = 'NULL' AND NOT coalesce(v_type IN ('SWIFT'), false) THEN 'settlement_method:null' END,
        CASE WHEN k_routing_number = 'NULL' AND NOT false THEN 'routing_number:null' END,
        CASE WHEN k_account_number = 'NULL' AND NOT false THEN 'account_number:null' END,
        CASE WHEN k_sec_code = 'NULL' AND NOT false THEN 'sec_code:null' END,
        CASE WHEN k_addenda_records = 'NULL' AND NOT coalesce(v_type IN ('ACH'), false) THEN 'addenda_records:null' END,
        CASE WHEN k_batch_number = 'NULL' AND NOT coalesce(v_type IN ('ACH'), false) THEN 'batch_number:null' END,
        CASE WHEN k_company_entry_description = 'NULL' AND NOT coalesce(v_type IN ('ACH'), false) THEN 'company_entry_description:null' END,
        CASE WHEN k_bank_name = 'NULL' AND NOT false THEN 'bank_name:null' END,
        CASE WHEN k_intermediary_bank = 'NULL' AND NOT coalesce(v_type IN ('WIRE'), false) THEN 'intermediary_bank:null' END,
        CASE WHEN k_beneficiary_name = 'NULL' AND NOT coalesce(v_type IN ('WIRE'), false) THEN 'beneficiary_name:null' END,
        CASE WHEN k_reference_number = 'NULL' AND NOT coalesce(v_type IN ('WIRE'), false) THEN 'reference_number:null' END,
        CASE WHEN k_iban = 'NULL' AND NOT false THEN 'iban:null' END,
        CASE WHEN k_bic = 'NULL' AND NOT false THEN 'bic:null' END,
        CASE WHEN k_sepa_type = 'NULL' AND NOT false THEN 'sepa_type:null' END,
        CASE WHEN k_mandate_reference = 'NULL' AND NOT coalesce(v_type IN ('SEPA'), false) THEN 'mandate_reference:null' END,
        CASE WHEN k_creditor_id = 'NULL' AND NOT coalesce(v_type IN ('SEPA'), false) THEN 'creditor_id:null' END,
        CASE WHEN k_batch_booking = 'NULL' AND NOT coalesce(v_type IN ('SEPA'), false) THEN 'batch_booking:null' END,
        CASE WHEN k_clearing_system = 'NULL' AND NOT false THEN 'clearing_system:null' END,
        CASE WHEN k_priority = 'NULL' AND NOT false THEN 'priority:null' END,
        CASE WHEN k_purpose_code = 'NULL' AND NOT coalesce(v_type IN ('RTP'), false) THEN 'purpose_code:null' END,
        CASE WHEN k_network = 'NULL' AND NOT false THEN 'network:null' END,
        CASE WHEN k_wallet_address = 'NULL' AND NOT false THEN 'wallet_address:null' END,
        CASE WHEN k_gas_fee = 'NULL' AND NOT coalesce(v_type IN ('CRYPTO'), false) THEN 'gas_fee:null' END,
        CASE WHEN k_confirmation_blocks = 'NULL' AND NOT coalesce(v_type IN ('CRYPTO'), false) THEN 'confirmation_blocks:null' END,
        CASE WHEN k_card_number = 'NULL' AND NOT false THEN 'card_number:null' END,
        CASE WHEN k_expiry_month = 'NULL' AND NOT false THEN 'expiry_month:null' END,
        CASE WHEN k_expiry_year = 'NULL' AND NOT false THEN 'expiry_year:null' END,
        CASE WHEN k_cvv = 'NULL' AND NOT false THEN 'cvv:null' END,
        CASE WHEN k_card_type = 'NULL' AND NOT false THEN 'card_type:null' END,
        CASE WHEN k_card_holder = 'NULL' AND NOT false THEN 'card_holder:null' END,
        CASE WHEN k_billing_address = 'NULL' AND NOT false THEN 'billing_address:null' END,
        CASE WHEN k_payment_id IS NOT NULL AND k_payment_id <> 'NULL' AND v_payment_id IS NULL THEN 'payment_id:type' END,
        CASE WHEN k_type IS NOT NULL AND k_type <> 'NULL' AND v_type IS NULL THEN 'type:type' END,
        CASE WHEN k_amount IS NOT NULL AND k_amount <> 'NULL' AND v_amount IS NULL THEN 'amount:type' END,
        CASE WHEN k_currency IS NOT NULL AND k_currency <> 'NULL' AND v_currency IS NULL THEN 'currency:type' END,
        CASE WHEN k_created_at IS NOT NULL AND k_created_at <> 'NULL' AND v_created_at IS NULL THEN 'created_at:format' END,
        CASE WHEN k_status IS NOT NULL AND k_status <> 'NULL' AND v_status IS NULL THEN 'status:type' END,
        CASE WHEN k_metadata IS NOT NULL AND k_metadata <> 'NULL' AND v_metadata IS NULL THEN 'metadata:type' END,
        CASE WHEN k_swift_code IS NOT NULL AND k_swift_code <> 'NULL' AND v_swift_code IS NULL THEN 'swift_code:type' END,
        CASE WHEN k_sender_bic IS NOT NULL AND k_sender_bic <> 'NULL' AND v_sender_bic IS NULL THEN 'sender_bic:type' END,
        CASE WHEN k_receiver_bic IS NOT NULL AND k_receiver_bic <> 'NULL' AND v_receiver_bic IS NULL THEN 'receiver_bic:type' END,
        CASE WHEN k_correspondent_bank IS NOT NULL AND k_correspondent_bank <> 'NULL' AND v_correspondent_bank IS NULL THEN 'correspondent_bank:type' END,
        CASE WHEN k_message_type IS NOT NULL AND k_message_type <> 'NULL' AND v_message_type IS NULL THEN 'message_type:type' END,
        CASE WHEN k_settlement_method IS NOT NULL AND k_settlement_method <> 'NULL' AND v_settlement_method IS NULL THEN 'settlement_method:type' END,
        CASE WHEN k_routing_number IS NOT NULL AND k_routing_number <> 'NULL' AND v_routing_number IS NULL THEN 'routing_number:type' END,
        CASE WHEN k_account_number IS NOT NULL AND k_account_number <> 'NULL' AND v_account_number IS NULL THEN 'account_number:type' END,
        CASE WHEN k_sec_code IS NOT NULL AND k_sec_code <> 'NULL' AND v_sec_code IS NULL THEN 'sec_code:type' END,
        CASE WHEN k_addenda_records IS NOT NULL AND k_addenda_records <> 'NULL' AND v_addenda_records IS NULL THEN 'addenda_records:type' END,
        CASE WHEN k_batch_number IS NOT NULL AND k_batch_number <> 'NULL' AND v_batch_number IS NULL THEN 'batch_number:type' END,
        CASE WHEN k_company_entry_description IS NOT NULL AND k_company_entry_description <> 'NULL' AND v_company_entry_description IS NULL THEN 'company_entry_description:type' END,
        CASE WHEN k_bank_name IS NOT NULL AND k_bank_name <> 'NULL' AND v_bank_name IS NULL THEN 'bank_name:type' END,
        CASE WHEN k_intermediary_bank IS NOT NULL AND k_intermediary_bank <> 'NULL' AND v_intermediary_bank IS NULL THEN 'intermediary_bank:type' END,
        CASE WHEN k_beneficiary_name IS NOT NULL AND k_beneficiary_name <> 'NULL' AND v_beneficiary_name IS NULL THEN 'beneficiary_name:type' END,
        CASE WHEN k_reference_number IS NOT NULL AND k_reference_number <> 'NULL' AND v_reference_number IS NULL THEN 'reference_number:type' END,
        CASE WHEN k_iban IS NOT NULL AND k_iban <> 'NULL' AND v_iban IS NULL THEN 'iban:type' END,
        CASE WHEN k_bic IS NOT NULL AND k_bic <> 'NULL' AND v_bic IS NULL THEN 'bic:type' END,
        CASE WHEN k_sepa_type IS NOT NULL AND k_sepa_type <> 'NULL' AND v_sepa_type IS NULL THEN 'sepa_type:type' END,
        CASE WHEN k_mandate_reference IS NOT NULL AND k_mandate_reference <> 'NULL' AND v_mandate_reference IS NULL THEN 'mandate_reference:type' END,
        CASE WHEN k_creditor_id IS NOT NULL AND k_creditor_id <> 'NULL' AND v_creditor_id IS NULL THEN 'creditor_id:type' END,
        CASE WHEN k_batch_booking IS NOT NULL AND k_batch_booking <> 'NULL' AND v_batch_booking IS NULL THEN 'batch_booking:type' END,
        CASE WHEN k_clearing_system IS NOT NULL AND k_clearing_system <> 'NULL' AND v_clearing_system IS NULL THEN 'clearing_system:type' END,
        CASE WHEN k_priority IS NOT NULL AND k_priority <> 'NULL' AND v_priority IS NULL THEN 'priority:type' END,
        CASE WHEN k_purpose_code IS NOT NULL AND k_purpose_code <> 'NULL' AND v_purpose_code IS NULL THEN 'purpose_code:type' END,
        CASE WHEN k_network IS NOT NULL AND k_network <> 'NULL' AND v_network IS NULL THEN 'network:type' END,
        CASE WHEN k_wallet_address IS NOT NULL AND k_wallet_address <> 'NULL' AND v_wallet_address IS NULL THEN 'wallet_address:type' END,
        CASE WHEN k_gas_fee IS NOT NULL AND k_gas_fee <> 'NULL' AND v_gas_fee IS NULL THEN 'gas_fee:type' END,
        CASE WHEN k_confirmation_blocks IS NOT NULL AND k_confirmation_blocks <> 'NULL' AND v_confirmation_blocks IS NULL THEN 'confirmation_blocks:type' END,
        CASE WHEN k_card_number IS NOT NULL AND k_card_number <> 'NULL' AND v_card_number IS NULL THEN 'card_number:type' END,
        CASE WHEN k_expiry_month IS NOT NULL AND k_expiry_month <> 'NULL' AND v_expiry_month IS NULL THEN 'expiry_month:type' END,
        CASE WHEN k_expiry_year IS NOT NULL AND k_expiry_year <> 'NULL' AND v_expiry_year IS NULL THEN 'expiry_year:type' END,
        CASE WHEN k_cvv IS NOT NULL AND k_cvv <> 'NULL' AND v_cvv IS NULL THEN 'cvv:type' END,
        CASE WHEN k_card_type IS NOT NULL AND k_card_type <> 'NULL' AND v_card_type IS NULL THEN 'card_type:type' END,
        CASE WHEN k_card_holder IS NOT NULL AND k_card_holder <> 'NULL' AND v_card_holder IS NULL THEN 'card_holder:type' END,
        CASE WHEN k_billing_address IS NOT NULL AND k_billing_address <> 'NULL' AND v_billing_address IS NULL THEN 'billing_address:type' END,
        CASE WHEN v_payment_id IS NULL AND NOT (k_payment_id IS NOT NULL AND (k_payment_id = 'NULL' OR v_payment_id IS NULL)) THEN 'payment_id:missing' END,
        CASE WHEN v_amount IS NULL AND NOT (k_amount IS NOT NULL AND (k_amount = 'NULL' OR v_amount IS NULL)) THEN 'amount:missing' END,
        CASE WHEN v_amount <= 0 OR isnan(v_amount) THEN 'amount:not_positive' END,
        CASE WHEN coalesce(v_type IN ('SWIFT', 'ACH', 'SEPA', 'WIRE', 'CRYPTO', 'RTP', 'CARD'), false) THEN CASE WHEN v_currency IS NULL AND NOT (k_currency IS NOT NULL AND (k_currency = 'NULL' OR v_currency IS NULL)) THEN 'currency:missing' END END,
        CASE WHEN coalesce(v_type IN ('SWIFT', 'ACH', 'SEPA', 'WIRE', 'CRYPTO', 'RTP', 'CARD'), false) AND v_currency IS NOT NULL AND ((v_type = 'CRYPTO' AND NOT length(v_currency) BETWEEN 3 AND 10) OR (v_type <> 'CRYPTO' AND length(v_currency) <> 3)) THEN 'currency:length' END,
        CASE WHEN v_type = 'SWIFT' THEN CASE WHEN v_swift_code IS NULL AND NOT (k_swift_code IS NOT NULL AND (k_swift_code = 'NULL' OR v_swift_code IS NULL)) THEN 'swift_code:missing' END END,
        CASE WHEN v_type = 'SWIFT' THEN CASE WHEN v_sender_bic IS NULL AND NOT (k_sender_bic IS NOT NULL AND (k_sender_bic = 'NULL' OR v_sender_bic IS NULL)) THEN 'sender_bic:missing' END END,
        CASE WHEN v_type = 'SWIFT' THEN CASE WHEN v_receiver_bic IS NULL AND NOT (k_receiver_bic IS NOT NULL AND (k_receiver_bic = 'NULL' OR v_receiver_bic IS NULL)) THEN 'receiver_bic:missing' END END,
        CASE WHEN v_type = 'ACH' THEN CASE WHEN v_routing_number IS NULL AND NOT (k_routing_number IS NOT NULL AND (k_routing_number = 'NULL' OR v_routing_number IS NULL)) THEN 'routing_number:missing' END END,
        CASE WHEN v_type = 'ACH' THEN CASE WHEN v_account_number IS NULL AND NOT (k_account_number IS NOT NULL AND (k_account_number = 'NULL' OR v_account_number IS NULL)) THEN 'account_number:missing' END END,
        CASE WHEN v_type = 'ACH' THEN CASE WHEN v_sec_code IS NULL AND NOT (k_sec_code IS NOT NULL AND (k_sec_code = 'NULL' OR v_sec_code IS NULL)) THEN 'sec_code:missing' END END,
        CASE WHEN v_type = 'SEPA' THEN CASE WHEN v_iban IS NULL AND NOT (k_iban IS NOT NULL AND (k_iban = 'NULL' OR v_iban IS NULL)) THEN 'iban:missing' END END,
        CASE WHEN v_type = 'SEPA' THEN CASE WHEN v_bic IS NULL AND NOT (k_bic IS NOT NULL AND (k_bic = 'NULL' OR v_bic IS NULL)) THEN 'bic:missing' END END,
        CASE WHEN v_type = 'SEPA' THEN CASE WHEN v_sepa_type IS NULL AND NOT (k_sepa_type IS NOT NULL AND (k_sepa_type = 'NULL' OR v_sepa_type IS NULL)) THEN 'sepa_type:missing' END END,
        CASE WHEN v_type = 'WIRE' THEN CASE WHEN v_routing_number IS NULL AND NOT (k_routing_number IS NOT NULL AND (k_routing_number = 'NULL' OR v_routing_number IS NULL)) THEN 'routing_number:missing' END END,
        CASE WHEN v_type = 'WIRE' THEN CASE WHEN v_account_number IS NULL AND NOT (k_account_number IS NOT NULL AND (k_account_number = 'NULL' OR v_account_number IS NULL)) THEN 'account_number:missing' END END,
        CASE WHEN v_type = 'WIRE' THEN CASE WHEN v_bank_name IS NULL AND NOT (k_bank_name IS NOT NULL AND (k_bank_name = 'NULL' OR v_bank_name IS NULL)) THEN 'bank_name:missing' END END,
        CASE WHEN v_type = 'CRYPTO' THEN CASE WHEN v_network IS NULL AND NOT (k_network IS NOT NULL AND (k_network = 'NULL' OR v_network IS NULL)) THEN 'network:missing' END END,
        CASE WHEN v_type = 'CRYPTO' THEN CASE WHEN v_wallet_address IS NULL AND NOT (k_wallet_address IS NOT NULL AND (k_wallet_address = 'NULL' OR v_wallet_address IS NULL)) THEN 'wallet_address:missing' END END,
        CASE WHEN v_type = 'RTP' THEN CASE WHEN v_clearing_system IS NULL AND NOT (k_clearing_system IS NOT NULL AND (k_clearing_system = 'NULL' OR v_clearing_system IS NULL)) THEN 'clearing_system:missing' END END,
        CASE WHEN v_type = 'RTP' THEN CASE WHEN CASE WHEN k_priority IS NULL AND v_type = 'RTP' THEN 'HIGH' ELSE v_priority END IS NULL AND NOT (k_priority IS NOT NULL AND (k_priority = 'NULL' OR v_priority IS NULL)) THEN 'priority:missing' END END,
        CASE WHEN v_type = 'RTP' THEN CASE WHEN CASE WHEN k_settlement_method IS NULL AND v_type = 'RTP' THEN 'REAL_TIME' WHEN k_settlement_method IS NULL AND v_type = 'SWIFT' THEN 'COVR' ELSE v_settlement_method END IS NULL AND NOT (k_settlement_method IS NOT NULL AND (k_settlement_method = 'NULL' OR v_settlement_method IS NULL)) THEN 'settlement_method:missing' END END,
        CASE WHEN v_type = 'CARD' THEN CASE WHEN v_card_number IS NULL AND NOT (k_card_number IS NOT NULL AND (k_card_number = 'NULL' OR v_card_number IS NULL)) THEN 'card_number:missing' END END,
        CASE WHEN v_type = 'CARD' THEN CASE WHEN v_expiry_month IS NULL AND NOT (k_expiry_month IS NOT NULL AND (k_expiry_month = 'NULL' OR v_expiry_month IS NULL)) THEN 'expiry_month:missing' END END,
        CASE WHEN v_type = 'CARD' THEN CASE WHEN v_expiry_year IS NULL AND NOT (k_expiry_year IS NOT NULL AND (k_expiry_year = 'NULL' OR v_expiry_year IS NULL)) THEN 'expiry_year:missing' END END,
        CASE WHEN v_type = 'CARD' THEN CASE WHEN v_cvv IS NULL AND NOT (k_cvv IS NOT NULL AND (k_cvv = 'NULL' OR v_cvv IS NULL)) THEN 'cvv:missing' END END,
        CASE WHEN v_type = 'CARD' THEN CASE WHEN v_card_type IS NULL AND NOT (k_card_type IS NOT NULL AND (k_card_type = 'NULL' OR v_card_type IS NULL)) THEN 'card_type:missing' END END,
        CASE WHEN v_type = 'CARD' THEN CASE WHEN v_card_holder IS NULL AND NOT (k_card_holder IS NOT NULL AND (k_card_holder = 'NULL' OR v_card_holder IS NULL)) THEN 'card_holder:missing' END END,
        CASE WHEN v_type = 'CARD' THEN CASE WHEN v_billing_address IS NULL AND NOT (k_billing_address IS NOT NULL AND (k_billing_address = 'NULL' OR v_billing_address IS NULL)) THEN 'billing_address:missing' END END,
        CASE WHEN v_type = 'ACH' AND len(list_filter(v_addenda_records, lambda e: e IS NULL)) > 0 THEN 'addenda_records:type' END,
        CASE WHEN v_type = 'CARD' AND NOT length(v_card_number) BETWEEN 15 AND 16 THEN 'card_number:length' END,
        CASE WHEN v_type = 'CARD' AND NOT length(v_cvv) BETWEEN 3 AND 4 THEN 'cvv:length' END,
        CASE WHEN v_type = 'CARD' AND NOT v_expiry_month BETWEEN 1 AND 12 THEN 'expiry_month:range' END,
        CASE WHEN v_type = 'CARD' AND v_expiry_year < 2024 THEN 'expiry_year:range' END,
        CASE WHEN v_type = 'CARD' AND v_card_type NOT IN ('VISA', 'MASTERCARD', 'AMEX') THEN 'card_type:value' END,
        CASE WHEN NOT coalesce(v_type IN ('SWIFT', 'ACH', 'SEPA', 'WIRE', 'CRYPTO', 'RTP', 'CARD'), false) THEN 'type:unknown' END])) AS codes
    FROM r
)
SELECT seq,
       v_payment_id AS payment_id, v_type AS type, v_amount AS amount, v_currency AS currency,
       CASE WHEN NOT parsed THEN NULL WHEN k_created_at IS NULL THEN TIMESTAMP '2026-03-09 00:00:00' ELSE v_created_at END AS created_at,
       CASE WHEN parsed THEN codes ELSE ['body:json'] END AS errors,
       CASE WHEN parsed THEN len(codes) = 0 ELSE false END AS valid
FROM c
