WITH months AS (
    SELECT date_trunc('month', order_date)::DATE AS month_start, channel AS order_channel,
           count(*) AS order_count,
           count(*) FILTER (order_status = 'cancelled') / count(*) AS cancel_rate,
           coalesce(sum(total_amount) FILTER (order_status IS DISTINCT FROM 'cancelled'), 0)
               ::DECIMAL(22, 2) AS revenue_amount
    FROM {{models/current_orders}} WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT m.*,
       m.revenue_amount::DOUBLE
           / nullif(sum(m.revenue_amount) OVER (PARTITION BY m.month_start), 0) AS revenue_share,
       (m.revenue_amount - p.revenue_amount)::DOUBLE / nullif(p.revenue_amount, 0) AS revenue_growth
FROM months m
LEFT JOIN months p ON p.order_channel IS NOT DISTINCT FROM m.order_channel
                  AND p.month_start = m.month_start - INTERVAL 1 MONTH
