SELECT md5(product_id) AS product_key,
       * REPLACE (CASE lower(trim(is_active, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END
                  AS is_active)
FROM {{models/current_products}}
