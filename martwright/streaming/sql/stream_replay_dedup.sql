SELECT DISTINCT _batch_id, * EXCLUDE (_batch_id, _ingest_timestamp, _source_file, ingest_date)
FROM bronze_orders
