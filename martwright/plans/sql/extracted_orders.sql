-- One row per order and extract.
SELECT * FROM order_extracts WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id, extracted_at
    ORDER BY updated_at DESC, customer_id DESC, order_date DESC, order_status DESC, channel DESC,
             shipping_city DESC, shipping_state DESC, shipping_country DESC, created_at DESC,
             total_amount DESC) = 1
