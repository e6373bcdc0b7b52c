SELECT 'bronze_orders' AS table_name, _batch_id, _source_file, _ingest_timestamp FROM bronze_orders
UNION ALL
SELECT 'bronze_customers', _batch_id, _source_file, _ingest_timestamp FROM bronze_customers
