WITH runs AS {{plans/customer_runs}}
SELECT * EXCLUDE (opened_by, closed_by) FROM {{plans/customer_versions}}
