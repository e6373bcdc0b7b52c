-- The fact after all runs, with the run that last wrote each row.
WITH runs AS {{plans/warehouse_runs}}
SELECT * EXCLUDE (is_loaded) FROM {{plans/delivered_facts}} WHERE is_loaded
QUALIFY run_at = max(run_at) OVER (PARTITION BY order_id)
