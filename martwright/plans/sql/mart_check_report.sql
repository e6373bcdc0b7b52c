WITH checked AS (
    SELECT 0 AS part, 'dim_customers' AS table_name, md5(customer_id) AS customer_key,
           * REPLACE (lower(email) AS email), segment AS customer_segment, tier AS customer_tier,
           updated_at AS scd_valid_from, md5(customer_id || '|' || updated_at::VARCHAR) AS scd_id
    FROM {{models/current_customers}} WHERE updated_at IS NOT NULL
    UNION ALL BY NAME
    SELECT 0 AS part, 'fact_orders' AS table_name, * FROM {{plans/star_schema_build}}
)
SELECT * FROM {{contracts/check_report}} WHERE table_name IN ('dim_customers', 'fact_orders')
