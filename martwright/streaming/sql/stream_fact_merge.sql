SELECT md5(order_id) AS order_key, order_id, o.customer_id, md5(c.customer_id) AS customer_key,
       order_date, order_status, order_channel, shipping_city, shipping_state, shipping_country,
       segment AS customer_segment, tier AS customer_tier, order_amount, o.created_at, o.updated_at
FROM {{models/latest_landed_orders}} o
LEFT JOIN {{models/current_customers}} c ON c.customer_id = o.customer_id
