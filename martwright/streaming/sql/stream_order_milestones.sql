SELECT order_id,
       min(updated_at_value) FILTER (order_status = 'pending') AS pending_at,
       min(updated_at_value) FILTER (order_status = 'confirmed') AS confirmed_at,
       min(updated_at_value) FILTER (order_status = 'shipped') AS shipped_at,
       min(updated_at_value) FILTER (order_status = 'delivered') AS delivered_at,
       min(updated_at_value) FILTER (order_status = 'cancelled') AS cancelled_at,
       epoch_us(delivered_at) - epoch_us(pending_at) AS delivery_micros
FROM {{models/landed_orders}}
WHERE order_id IS NOT NULL AND updated_at_value IS NOT NULL
  AND order_status IN ('pending', 'confirmed', 'shipped', 'delivered', 'cancelled')
GROUP BY order_id
