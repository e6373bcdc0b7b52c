WITH checked AS (
    SELECT 0 AS part, 'raw_orders' AS table_name, * FROM raw_orders
    UNION ALL BY NAME
    SELECT 0 AS part, 'raw_customers' AS table_name, * FROM raw_customers
)
SELECT * FROM {{contracts/check_report}} WHERE table_name IN ('raw_orders', 'raw_customers')
