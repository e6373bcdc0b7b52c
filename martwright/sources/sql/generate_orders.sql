SELECT printf('ORD-%06d', i) AS order_id,
       printf('CUST-%05d', i % (SELECT greatest(count(*), 1) FROM raw_customers) + 1) AS customer_id,
       DATE '2024-01-01' + (i % 3650)::INT AS order_date,
       ['pending', 'confirmed', 'shipped', 'delivered', 'cancelled'][i % 5 + 1] AS order_status,
       ['web', 'mobile', 'store', 'api'][i % 4 + 1] AS channel,
       'City' || i AS shipping_city, 'CA' AS shipping_state, 'US' AS shipping_country,
       order_date::TIMESTAMP AS created_at, order_date::TIMESTAMP AS updated_at,
       (100 + 10.5 * i)::DECIMAL(24, 2) AS total_amount
FROM (SELECT row_number() OVER () AS i FROM raw_orders)
