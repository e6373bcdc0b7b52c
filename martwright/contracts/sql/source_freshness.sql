WITH newest(table_name, checked_at, max_loaded_at) AS (
    SELECT 'order_extracts', extracted_at, max(updated_at) FROM order_extracts GROUP BY 2
    UNION ALL
    SELECT 'customer_extracts', extracted_at, max(updated_at) FROM customer_extracts GROUP BY 2
    UNION ALL
    SELECT 'bronze_orders', TIMESTAMP '2026-01-01 12:00:00', max(_ingest_timestamp)
    FROM bronze_orders
    UNION ALL
    SELECT 'bronze_customers', TIMESTAMP '2026-01-01 12:00:00', max(_ingest_timestamp)
    FROM bronze_customers
)
SELECT *, epoch_us(checked_at) - epoch_us(max_loaded_at) AS age_micros,
       CASE WHEN age_micros IS NULL OR age_micros > 49 * 3600000000 THEN 'error'
            WHEN age_micros > 25 * 3600000000 THEN 'warn' ELSE 'pass' END AS status
FROM newest
