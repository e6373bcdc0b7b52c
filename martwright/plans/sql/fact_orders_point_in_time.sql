WITH history AS {{plans/snap_customers}}
SELECT o.order_id, o.customer_id, o.created_at, o.total_amount AS order_amount, v.scd_id,
       v.segment AS segment_at_order, v.tier AS tier_at_order, c.tier AS current_tier
FROM {{models/current_orders}} o
LEFT JOIN history v ON v.customer_id = o.customer_id AND v.valid_from <= o.created_at
                   AND (v.valid_to IS NULL OR v.valid_to > o.created_at)
LEFT JOIN history c ON c.customer_id = o.customer_id AND c.valid_to IS NULL
