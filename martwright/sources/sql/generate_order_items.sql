SELECT printf('ITEM-%07d', i) AS order_item_id, printf('ORD-%06d', i) AS order_id,
       printf('PROD-%04d', i % (SELECT greatest(count(*), 1) FROM raw_products) + 1) AS product_id,
       (i % 5 + 1)::INT AS quantity, (50 + 5 * i)::DECIMAL(24, 2) AS unit_price,
       0::DECIMAL(12, 2) AS discount_pct, (quantity * unit_price)::DECIMAL(24, 2) AS line_total
FROM (SELECT row_number() OVER () AS i FROM raw_orders)
