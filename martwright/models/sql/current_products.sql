SELECT * FROM raw_products WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY product_name DESC, category DESC, subcategory DESC, brand DESC, unit_price DESC,
             cost_price DESC, weight_kg DESC, is_active DESC, created_at DESC) = 1
