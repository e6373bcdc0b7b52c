SELECT *, count(*) OVER (PARTITION BY surrogate_key) > 1 AS is_collision
FROM (SELECT order_id, product_id,
             md5(coalesce(order_id, '_surrogate_key_null_') || '-'
                 || coalesce(product_id, '_surrogate_key_null_')) AS surrogate_key,
             count(*) AS line_count
      FROM raw_order_items GROUP BY ALL)
