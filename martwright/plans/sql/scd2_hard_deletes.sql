WITH states AS {{plans/customer_states}}
SELECT d.id AS customer_id, md5(d.id || '|' || d.valid_from::VARCHAR) AS scd_id, d.deleted_at,
       min(r.run_at) AS returned_at
FROM states d
LEFT JOIN states r ON r.id = d.id AND r.event = 'returned' AND r.run_at > d.run_at
WHERE d.event = 'deleted'
GROUP BY ALL
