WITH checked AS (
    SELECT 0 AS part, 'stg_orders' AS table_name, * FROM {{models/stg_orders}}
    UNION ALL BY NAME
    SELECT 0 AS part, 'stg_customers' AS table_name, * FROM {{models/stg_customers}}
)
SELECT * FROM {{contracts/check_report}} WHERE table_name IN ('stg_orders', 'stg_customers')
