SELECT md5(coalesce(o.order_id, '_surrogate_key_null_')) AS order_key, o.order_id, o.customer_id,
       CASE WHEN o.customer_id IN (SELECT customer_id FROM raw_customers WHERE updated_at IS NOT NULL)
            THEN md5(o.customer_id) END AS customer_key,
       o.order_date, o.order_status, o.channel AS order_channel, o.shipping_city, o.shipping_state,
       o.shipping_country, c.segment AS customer_segment, c.tier AS customer_tier,
       o.total_amount AS order_amount, o.created_at, o.updated_at
FROM raw_orders o LEFT JOIN raw_customers c ON c.customer_id = o.customer_id
