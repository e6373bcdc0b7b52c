WITH runs AS {{plans/warehouse_runs}},
dimension AS (SELECT md5(customer_id) AS key FROM {{plans/customer_versions}} WHERE valid_to IS NULL)
SELECT order_id, customer_id, customer_key AS old_customer_key,
       coalesce(customer_key, d.key) AS new_customer_key,
       CASE WHEN customer_key IS NOT NULL THEN 'deleted' WHEN d.key IS NULL THEN 'unknown'
            ELSE 'repaired' END AS outcome
FROM {{plans/fact_orders_incremental}} f
LEFT JOIN dimension d ON d.key = md5(f.customer_id)
WHERE customer_key IS NULL OR customer_key NOT IN (SELECT key FROM dimension)
