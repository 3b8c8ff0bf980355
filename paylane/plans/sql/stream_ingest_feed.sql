-- The whole feed ingested as a stream equals the batch ingest.
SELECT * FROM ({{ingest_payment_feed}})
