SELECT 'raw_orders' AS table_name, 'updated_before_created' AS rule_name, order_id AS record_id
FROM raw_orders WHERE updated_at < created_at
UNION ALL
SELECT 'raw_customers', 'updated_before_created', customer_id
FROM raw_customers WHERE updated_at < created_at
UNION ALL
SELECT 'raw_orders', 'date_differs_from_created', order_id
FROM raw_orders WHERE order_date != created_at::DATE
UNION ALL
SELECT 'raw_order_items', 'line_total_mismatch', order_item_id
FROM raw_order_items WHERE line_total != quantity * unit_price::DECIMAL(24, 2)
UNION ALL
SELECT 'raw_order_items', 'discount_out_of_range', order_item_id
FROM raw_order_items WHERE discount_pct < 0 OR discount_pct > 100
UNION ALL
SELECT 'raw_products', 'priced_below_cost', product_id
FROM raw_products WHERE unit_price < cost_price
