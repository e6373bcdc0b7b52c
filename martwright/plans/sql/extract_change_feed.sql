WITH runs AS {{plans/order_runs}},
this AS {{plans/extracted_orders}},
previous AS (
    SELECT o.* REPLACE (later.run_at AS extracted_at)
    FROM this o JOIN runs r ON r.run_at = o.extracted_at JOIN runs later ON later.n = r.n + 1
)
SELECT t.extracted_at, if(p.order_id IS NULL, 'insert', 'update') AS change_type,
       t.* EXCLUDE (extracted_at),
       p.order_id IS NOT NULL
           AND coalesce(t.updated_at IS NULL OR t.updated_at <= p.updated_at, false) AS is_silent
FROM (FROM this EXCEPT FROM previous) t
LEFT JOIN previous p ON p.order_id = t.order_id AND p.extracted_at = t.extracted_at
UNION ALL
SELECT extracted_at, 'delete', * EXCLUDE (extracted_at), false
FROM previous ANTI JOIN this USING (order_id, extracted_at)
