WITH held(table_name, column_name, repeated_value, whole_row) AS (
    SELECT 'raw_orders', 'order_id', order_id, t::VARCHAR FROM raw_orders t
    UNION ALL SELECT 'raw_customers', 'customer_id', customer_id, t::VARCHAR FROM raw_customers t
    UNION ALL SELECT 'raw_customers', 'email', email, t::VARCHAR FROM raw_customers t
    UNION ALL SELECT 'stg_customers', 'email', lower(email), t::VARCHAR FROM raw_customers t
    UNION ALL SELECT 'raw_products', 'product_id', product_id, t::VARCHAR FROM raw_products t
    UNION ALL
    SELECT 'raw_order_items', 'order_item_id', order_item_id, t::VARCHAR FROM raw_order_items t
)
SELECT table_name, column_name, repeated_value, count(*) AS row_count,
       count(DISTINCT whole_row) AS distinct_rows
FROM held WHERE repeated_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
