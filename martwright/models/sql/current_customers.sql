-- One row per customer: the latest, and of ties the greatest.
SELECT * FROM raw_customers WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY updated_at DESC, first_name DESC, last_name DESC, email DESC, phone DESC, segment DESC,
             tier DESC, city DESC, state DESC, country DESC, created_at DESC) = 1
