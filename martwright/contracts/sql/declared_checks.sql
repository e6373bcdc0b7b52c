SELECT table_name, unnest(string_split(names, ' ')) AS column_name, check_name FROM (VALUES
    ('raw_orders', 'not_null', 'order_id customer_id order_date order_status channel total_amount'),
    ('raw_orders', 'not_null', 'created_at updated_at'),
    ('raw_orders', 'unique', 'order_id'),
    ('raw_orders', 'accepted_values', 'order_status channel'),
    ('raw_customers', 'not_null', 'customer_id first_name last_name email segment tier'),
    ('raw_customers', 'not_null', 'created_at updated_at'),
    ('raw_customers', 'unique', 'customer_id email'),
    ('raw_customers', 'accepted_values', 'segment tier'),
    ('stg_orders', 'not_null', 'order_id customer_id order_date order_status order_channel'),
    ('stg_orders', 'not_null', 'order_amount created_at updated_at'),
    ('stg_orders', 'unique', 'order_id'),
    ('stg_orders', 'accepted_values', 'order_status order_channel'),
    ('stg_customers', 'not_null', 'customer_id first_name last_name full_name email'),
    ('stg_customers', 'not_null', 'customer_segment customer_tier created_at updated_at'),
    ('stg_customers', 'unique', 'customer_id email'),
    ('stg_customers', 'accepted_values', 'customer_segment customer_tier'),
    ('dim_customers', 'not_null', 'customer_key customer_id first_name last_name email scd_id'),
    ('dim_customers', 'not_null', 'customer_segment customer_tier created_at updated_at'),
    ('dim_customers', 'not_null', 'scd_valid_from'),
    ('dim_customers', 'unique', 'customer_key customer_id email scd_id'),
    ('dim_customers', 'accepted_values', 'customer_segment customer_tier'),
    ('fact_orders', 'not_null', 'order_key order_id customer_id customer_key order_date'),
    ('fact_orders', 'not_null', 'order_status order_channel order_amount created_at updated_at'),
    ('fact_orders', 'unique', 'order_key order_id'),
    ('fact_orders', 'accepted_values', 'order_status order_channel'),
    ('fact_orders', 'relationships', 'customer_key'),
    ('fact_orders', 'positive', 'order_amount')) declared(table_name, check_name, names)
