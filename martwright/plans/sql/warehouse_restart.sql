WITH runs AS {{plans/warehouse_runs}}
SELECT 'snap_customers' AS table_name, scd_id AS record_id, customer_id, updated_at,
       coalesce(closed_by, opened_by) AS written_at
FROM {{plans/customer_versions}}
UNION ALL
SELECT 'fact_orders', order_id, customer_id, updated_at, run_at FROM {{plans/loaded_facts}}
