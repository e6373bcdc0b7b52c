SELECT *, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to
FROM {{models/landed_customer_versions}} WHERE updated_at IS NOT NULL
