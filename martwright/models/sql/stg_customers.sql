SELECT customer_id, first_name, last_name, first_name || ' ' || last_name AS full_name,
       lower(email) AS email, phone, segment AS customer_segment, tier AS customer_tier,
       city, state, country, created_at, updated_at
FROM raw_customers
