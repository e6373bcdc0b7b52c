WITH target AS (
    SELECT * EXCLUDE (extracted_at) FROM {{plans/extracted_orders}}
    WHERE extracted_at = (SELECT max(extracted_at) FROM order_extracts)
),
changes AS {{models/current_orders}}
SELECT *, if(order_id IN (SELECT order_id FROM target), 'updated', 'inserted') AS merge_action
FROM changes
UNION ALL
SELECT *, 'kept' FROM target WHERE order_id NOT IN (SELECT order_id FROM changes)
