SELECT 'raw_orders' AS table_name, count(*) AS row_count FROM raw_orders
UNION ALL SELECT 'raw_customers', count(*) FROM raw_customers
UNION ALL SELECT 'raw_order_items', count(*) FROM raw_order_items
UNION ALL SELECT 'raw_products', count(*) FROM raw_products
UNION ALL SELECT 'order_extracts', count(*) FROM order_extracts
UNION ALL SELECT 'customer_extracts', count(*) FROM customer_extracts
UNION ALL SELECT 'bronze_orders', count(*) FROM bronze_orders
UNION ALL SELECT 'bronze_customers', count(*) FROM bronze_customers
UNION ALL SELECT 'csv_drops', count(*) FROM csv_drops
UNION ALL SELECT 'order_status_codes', count(*) FROM order_status_codes
