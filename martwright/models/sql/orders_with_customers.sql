SELECT o.* EXCLUDE (created_at, updated_at),
       o.created_at AS order_created_at, o.updated_at AS order_updated_at,
       c.full_name AS customer_name, c.customer_segment, c.customer_tier, c.email AS customer_email,
       c.city AS customer_city, c.state AS customer_state, c.country AS customer_country
FROM {{models/stg_orders}} o
LEFT JOIN {{models/stg_customers}} c ON o.customer_id = c.customer_id
