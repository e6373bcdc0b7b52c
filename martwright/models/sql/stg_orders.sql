SELECT order_id, customer_id, order_date, order_status, channel AS order_channel, shipping_city,
       shipping_state, shipping_country, total_amount AS order_amount, created_at, updated_at
FROM raw_orders
