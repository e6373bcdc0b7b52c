WITH judged AS (
    SELECT *, nullif(concat_ws(',',
        CASE WHEN order_id IS NULL OR customer_id IS NULL OR order_date IS NULL
               OR order_status IS NULL OR channel IS NULL OR total_amount IS NULL
               OR created_at IS NULL OR updated_at IS NULL THEN 'missing_value' END,
        CASE WHEN count(order_id) OVER (PARTITION BY order_id) > 1 THEN 'repeated_id' END,
        CASE WHEN order_status NOT IN ('pending', 'confirmed', 'shipped', 'delivered', 'cancelled')
             THEN 'bad_status' END,
        CASE WHEN channel NOT IN ('web', 'mobile', 'store', 'api') THEN 'bad_channel' END,
        CASE WHEN total_amount <= 0 THEN 'not_positive' END,
        CASE WHEN customer_id IS NOT NULL
              AND NOT EXISTS (FROM raw_customers c WHERE c.customer_id = o.customer_id)
             THEN 'unknown_customer' END), '') AS reasons
    FROM raw_orders o
)
SELECT * EXCLUDE (reasons), if(reasons IS NULL, 'accepted', 'quarantined') AS destination, reasons
FROM judged
