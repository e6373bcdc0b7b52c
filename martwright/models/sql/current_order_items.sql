SELECT * FROM raw_order_items WHERE order_item_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_item_id
    ORDER BY order_id DESC, product_id DESC, quantity DESC, unit_price DESC, discount_pct DESC,
             line_total DESC) = 1
