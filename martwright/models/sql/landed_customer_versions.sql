-- One row per customer and update time, null included.
SELECT * EXCLUDE (_ingest_timestamp) FROM {{models/typed_customers}} WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id, updated_at
    ORDER BY _ingest_timestamp DESC, first_name DESC, last_name DESC, email DESC, phone DESC,
             segment DESC, tier DESC, city DESC, state DESC, country DESC, created_at DESC) = 1
