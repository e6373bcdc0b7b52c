SELECT md5(order_item_id) AS order_item_key, order_item_id, md5(o.order_id) AS order_key, i.order_id,
       md5(p.product_id) AS product_key, i.product_id, customer_id, order_date, order_status,
       quantity, i.unit_price, discount_pct, line_total, cost_price
FROM {{models/current_order_items}} i
LEFT JOIN {{models/current_orders}} o ON o.order_id = i.order_id
LEFT JOIN {{models/current_products}} p ON p.product_id = i.product_id
