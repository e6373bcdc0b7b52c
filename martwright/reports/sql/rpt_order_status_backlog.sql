SELECT order_status, status_description, is_terminal_state, sort_order,
       count(order_id) AS order_count, coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS order_amount,
       count(*) FILTER (updated_at < TIMESTAMP '2025-12-25' AND is_terminal_state IS NOT TRUE)
           AS stuck_count,
       min(created_at) AS oldest_created_at
FROM {{models/current_orders}} FULL JOIN order_status_codes USING (order_status)
GROUP BY ALL
