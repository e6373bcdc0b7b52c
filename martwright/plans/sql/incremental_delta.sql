WITH runs AS {{plans/order_runs}},
loaded AS (SELECT * FROM {{plans/delivered_facts}} WHERE is_loaded)
SELECT *, if(order_id IN (SELECT order_id FROM loaded), 'updated', 'inserted') AS merge_action
FROM {{models/current_orders}}
WHERE updated_at > (SELECT max(updated_at) FROM loaded)
