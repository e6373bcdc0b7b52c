WITH raw_orders AS (
    SELECT *, order_channel AS channel, order_amount AS total_amount
    FROM {{models/latest_landed_orders}}
),
raw_customers AS (
    SELECT * FROM {{models/landed_customer_versions}}
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
)
SELECT * FROM {{plans/star_schema_build}}
