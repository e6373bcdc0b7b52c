WITH runs AS {{plans/customer_runs}},
offered AS (SELECT customer_id AS id, * FROM {{plans/extracted_customers}})
SELECT * FROM {{operators/snapshot_states}}
