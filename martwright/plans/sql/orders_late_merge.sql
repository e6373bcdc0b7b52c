-- The row that stays is the first delivery of the order's greatest updated_at.
SELECT order_id, customer_id, order_date, order_status, channel AS order_channel, shipping_city,
       shipping_state, shipping_country, total_amount AS order_amount, created_at, updated_at,
       extracted_at AS loaded_at,
       max(extracted_at) OVER (PARTITION BY order_id)
           < (SELECT max(extracted_at) FROM order_extracts) AS is_deleted
FROM {{plans/extracted_orders}}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, extracted_at) = 1
