SELECT coalesce(o.order_id, i.order_id) AS order_id,
       CASE WHEN o.order_id IS NULL THEN 'no_order' WHEN i.order_id IS NULL THEN 'no_lines'
            ELSE 'amount_differs' END AS problem,
       total_amount AS order_amount, count(order_item_id) AS line_count,
       coalesce(sum(line_total), 0)::DECIMAL(22, 2) AS lines_amount,
       (total_amount - lines_amount)::DECIMAL(22, 2) AS difference_amount
FROM {{models/current_orders}} o
FULL JOIN (FROM {{models/current_order_items}} WHERE order_id IS NOT NULL) i
       ON i.order_id = o.order_id
GROUP BY o.order_id, i.order_id, total_amount
HAVING problem != 'amount_differs' OR total_amount IS DISTINCT FROM lines_amount
