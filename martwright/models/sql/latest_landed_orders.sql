SELECT * EXCLUDE (_ingest_timestamp) FROM {{models/typed_orders}} WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, _ingest_timestamp DESC, customer_id DESC, order_date DESC,
             order_status DESC, order_channel DESC, shipping_city DESC, shipping_state DESC,
             shipping_country DESC, created_at DESC, order_amount DESC) = 1
