WITH dimension AS (SELECT DISTINCT customer_id FROM raw_customers WHERE updated_at IS NOT NULL),
models(model_name, was_run, row_count) AS (
    SELECT 'stg_orders', false, count(*) FROM raw_orders
    UNION ALL SELECT 'stg_customers', false, count(*) FROM raw_customers
    UNION ALL SELECT 'order_status_codes', false, count(*) FROM order_status_codes
    UNION ALL SELECT 'snap_customers', true, count(customer_id) FROM dimension
    UNION ALL SELECT 'dim_customers', true, count(customer_id) FROM dimension
    UNION ALL SELECT 'fact_orders', true, count(*) FROM {{plans/star_schema_build}}
)
SELECT model_name, was_run, row_count, count(status) AS checks_run,
       count(*) FILTER (status = 'fail') AS checks_failed
FROM models LEFT JOIN {{plans/mart_check_report}} ON table_name = model_name
GROUP BY ALL
