WITH orphans(table_name, column_name, missing_value) AS (
    SELECT 'raw_orders', 'customer_id', customer_id
    FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
    UNION ALL
    SELECT 'raw_orders', 'order_status', order_status
    FROM raw_orders ANTI JOIN order_status_codes USING (order_status)
    UNION ALL
    SELECT 'raw_order_items', 'order_id', order_id
    FROM raw_order_items ANTI JOIN raw_orders USING (order_id)
    UNION ALL
    SELECT 'raw_order_items', 'product_id', product_id
    FROM raw_order_items ANTI JOIN raw_products USING (product_id)
)
SELECT *, count(*) AS orphan_rows FROM orphans WHERE missing_value IS NOT NULL GROUP BY ALL
