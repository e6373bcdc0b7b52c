WITH orders AS (
    SELECT *, order_status IS DISTINCT FROM 'cancelled' AS is_sale FROM {{models/current_orders}}
),
calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
    FROM orders
),
days AS (
    SELECT order_date, count(order_id) AS order_count,
           count(*) FILTER (NOT is_sale) AS cancelled_count,
           count(DISTINCT customer_id) FILTER (is_sale) AS customer_count,
           coalesce(sum(total_amount) FILTER (is_sale), 0)::DECIMAL(22, 2) AS revenue_amount
    FROM calendar LEFT JOIN orders USING (order_date) GROUP BY order_date
)
SELECT *,
       sum(revenue_amount) OVER (ORDER BY order_date ROWS 6 PRECEDING)::DECIMAL(22, 2)
           AS revenue_7d_amount,
       sum(revenue_amount) OVER (PARTITION BY date_trunc('month', order_date)
                                 ORDER BY order_date)::DECIMAL(22, 2) AS month_to_date_amount
FROM days
