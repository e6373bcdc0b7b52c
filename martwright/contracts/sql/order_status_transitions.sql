WITH versions AS (
    SELECT DISTINCT order_id, order_status, updated_at_value FROM {{models/landed_orders}}
    WHERE order_id IS NOT NULL AND order_status IS NOT NULL AND updated_at_value IS NOT NULL
),
moves AS (
    SELECT order_id, order_status AS to_status,
           lag(order_status) OVER (PARTITION BY order_id ORDER BY updated_at_value, order_status)
               AS from_status
    FROM versions
)
SELECT from_status, to_status, count(*) AS transition_count, count(DISTINCT order_id) AS order_count,
       f.is_terminal_state AS leaves_terminal, t.sort_order < f.sort_order AS is_backward
FROM moves
LEFT JOIN order_status_codes f ON f.order_status = from_status
LEFT JOIN order_status_codes t ON t.order_status = to_status
WHERE from_status != to_status
GROUP BY ALL
