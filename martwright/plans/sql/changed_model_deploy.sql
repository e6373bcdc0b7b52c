WITH fact AS (FROM {{plans/fact_orders_incremental}}), merged AS (
    SELECT md5(order_id) AS order_key, order_id, customer_id, d.customer_key, order_date, order_status,
           channel AS order_channel, shipping_city, shipping_state, shipping_country,
           c.segment AS customer_segment, c.tier AS customer_tier, total_amount AS order_amount,
           o.created_at, o.updated_at,
           if(order_id IN (SELECT order_id FROM fact), 'updated', 'inserted') AS merge_action
    FROM {{models/current_orders}} o
    LEFT JOIN {{models/current_customers}} c USING (customer_id)
    LEFT JOIN {{plans/dim_customers}} d USING (customer_id)
    WHERE o.updated_at > (SELECT max(updated_at) FROM fact)
)
FROM merged UNION ALL BY NAME SELECT *, 'kept' AS merge_action FROM fact ANTI JOIN merged USING (order_id)
