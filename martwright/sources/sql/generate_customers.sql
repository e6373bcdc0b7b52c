SELECT printf('CUST-%05d', i) AS customer_id, 'First' || i AS first_name, 'Last' || i AS last_name,
       printf('cust-%d@example.com', i) AS email, printf('+1-555-000-%04d', i) AS phone,
       if(i % 2 = 0, 'B2B', 'B2C') AS segment,
       ['Bronze', 'Silver', 'Gold', 'Platinum'][i % 4 + 1] AS tier,
       'City' || i AS city, 'CA' AS state, 'US' AS country,
       TIMESTAMP '2024-01-01' + INTERVAL (i % 3650) DAY AS created_at,
       TIMESTAMP '2024-06-01' + INTERVAL (i % 3650) DAY AS updated_at
FROM (SELECT row_number() OVER () AS i FROM raw_customers)
