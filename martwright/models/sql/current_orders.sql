-- One row per order: the latest, and of ties the greatest.
SELECT * FROM raw_orders WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, customer_id DESC, order_date DESC, order_status DESC, channel DESC,
             shipping_city DESC, shipping_state DESC, shipping_country DESC, created_at DESC,
             total_amount DESC) = 1
