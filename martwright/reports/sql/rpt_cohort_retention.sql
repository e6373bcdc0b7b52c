WITH sales AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM {{models/current_sales}} WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention_rate,
       coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS revenue_amount
FROM sales JOIN sizes USING (cohort_month) GROUP BY 1, 2, 3
