SELECT md5(customer_id) AS customer_key, customer_id, first_name, last_name, lower(email) AS email,
       phone, segment AS customer_segment, tier AS customer_tier, city, state, country,
       created_at, updated_at, valid_from AS scd_valid_from, scd_id
FROM {{plans/snap_customers}} WHERE valid_to IS NULL
