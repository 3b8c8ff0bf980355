-- Outcomes of the payment stream; a single batch gives those of the batch plan.
SELECT * FROM ({{process_payments}})
