WITH customers AS (FROM raw_customers WHERE md5(customer_id) LIKE '0%'),
orders AS (FROM raw_orders SEMI JOIN customers USING (customer_id)),
items AS (FROM raw_order_items SEMI JOIN orders USING (order_id)),
copied(table_name, record_id) AS (
    SELECT 'raw_customers', customer_id FROM customers
    UNION ALL SELECT 'raw_orders', order_id FROM orders
    UNION ALL SELECT 'raw_order_items', order_item_id FROM items
    UNION ALL SELECT 'raw_products', product_id FROM raw_products SEMI JOIN items USING (product_id)
)
SELECT *, count(*) AS row_count FROM copied GROUP BY ALL
