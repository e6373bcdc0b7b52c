SELECT order_date, order_channel, count(*) AS order_count,
       count(*) FILTER (order_status = 'cancelled') AS cancelled_count,
       coalesce(sum(order_amount) FILTER (order_status IS DISTINCT FROM 'cancelled'), 0)
           ::DECIMAL(22, 2) AS revenue_amount
FROM {{models/latest_landed_orders}} WHERE order_date IS NOT NULL GROUP BY ALL
