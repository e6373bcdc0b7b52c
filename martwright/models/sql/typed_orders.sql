SELECT order_id, customer_id, order_date_value AS order_date, order_status, channel AS order_channel,
       shipping_city, shipping_state, shipping_country, total_amount_value AS order_amount,
       created_at_value AS created_at, updated_at_value AS updated_at, _ingest_timestamp
FROM {{models/landed_orders}} b
WHERE (b.order_date IS NULL) = (order_date_value IS NULL)
  AND (b.created_at IS NULL) = (created_at_value IS NULL)
  AND (b.updated_at IS NULL) = (updated_at_value IS NULL)
  AND (b.total_amount IS NULL) = (total_amount_value IS NULL)
