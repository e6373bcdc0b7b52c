WITH amounts(table_name, column_name, record_id, amount) AS (
    SELECT 'raw_orders', 'total_amount', order_id, total_amount FROM raw_orders
    UNION ALL SELECT 'raw_order_items', 'unit_price', order_item_id, unit_price FROM raw_order_items
    UNION ALL SELECT 'raw_order_items', 'line_total', order_item_id, line_total FROM raw_order_items
    UNION ALL SELECT 'raw_products', 'unit_price', product_id, unit_price FROM raw_products
    UNION ALL SELECT 'raw_products', 'cost_price', product_id, cost_price FROM raw_products
)
SELECT * FROM amounts WHERE amount <= 0
