WITH runs AS {{plans/warehouse_runs}}
SELECT * EXCLUDE (run_at, is_loaded) FROM {{plans/delivered_facts}}
WHERE run_at = (SELECT max(run_at) FROM runs)
