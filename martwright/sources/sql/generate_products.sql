SELECT printf('PROD-%04d', i) AS product_id, 'Product ' || i AS product_name,
       'Category' || (i % 3) AS category, 'Sub' || (i % 5) AS subcategory, 'Brand' || (i % 4) AS brand,
       (50 + 10 * i)::DECIMAL(24, 2) AS unit_price, (20 + 4 * i)::DECIMAL(24, 2) AS cost_price,
       (1 + 0.5 * i)::DECIMAL(24, 2) AS weight_kg, if(i % 10 = 0, 'False', 'True') AS is_active,
       TIMESTAMP '2020-01-01' + INTERVAL (30 * i % 3650) DAY AS created_at
FROM (SELECT row_number() OVER () AS i FROM raw_products)
