-- The fact row of every order in each of the enclosing statement's runs, and whether it is loaded.
SELECT md5(o.order_id) AS order_key, o.order_id, o.customer_id, md5(v.customer_id) AS customer_key,
       o.order_date, o.order_status, o.channel AS order_channel, o.shipping_city, o.shipping_state,
       o.shipping_country, c.segment AS customer_segment, c.tier AS customer_tier,
       o.total_amount AS order_amount, o.created_at, o.updated_at,
       m.run_at, coalesce(m.n = 1 OR o.updated_at > m.mark, false) AS is_loaded
FROM {{plans/extracted_orders}} o
JOIN {{plans/high_water_marks}} m ON m.run_at = o.extracted_at
LEFT JOIN {{plans/extracted_customers}} c
       ON c.customer_id = o.customer_id AND c.extracted_at = m.run_at
LEFT JOIN {{plans/customer_versions}} v
       ON v.customer_id = o.customer_id AND v.opened_by <= m.run_at
      AND (v.closed_by IS NULL OR v.closed_by > m.run_at)
