-- Ids submitted more than once, with copies, seq range, whether they differ, whether stored.
WITH d AS (
    SELECT payment_id, count(*) AS rows, count(DISTINCT seq) AS distinct_seq,
           min(seq) AS first_seq, max(seq) AS last_seq,
           count(DISTINCT to_json(struct_pack(payment_id, type, amount, currency, created_at, status, metadata, swift_code, sender_bic, receiver_bic, correspondent_bank, message_type, settlement_method, routing_number, account_number, sec_code, addenda_records, batch_number, company_entry_description, bank_name, intermediary_bank, beneficiary_name, reference_number, iban, bic, sepa_type, mandate_reference, creditor_id, batch_booking, clearing_system, priority, purpose_code, network, wallet_address, gas_fee, confirmation_blocks, card_number, expiry_month, expiry_year, cvv, card_type, card_holder, billing_address, database))) > 1 AS differing
    FROM payments WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1
), s AS (
    SELECT payment_id FROM payment_rows UNION SELECT payment_id FROM payment_docs
    UNION SELECT substr(key, 9) FROM kv_entries WHERE starts_with(key, 'payment:')
)
SELECT d.*, d.payment_id IN (SELECT payment_id FROM s) AS already_stored FROM d
