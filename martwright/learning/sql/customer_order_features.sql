WITH sales AS (
    SELECT *, DATE '2025-10-01' - order_date AS age FROM {{models/current_sales}} WHERE age > 0
),
channels AS (
    SELECT customer_id, channel AS main_channel FROM sales WHERE channel IS NOT NULL
    GROUP BY customer_id, channel
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, channel) = 1
)
SELECT customer_id, segment, tier, count(order_id) AS order_count,
       coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS spend_amount,
       count(*) FILTER (age <= 90) AS order_count_90d,
       coalesce(sum(total_amount) FILTER (age <= 90), 0)::DECIMAL(22, 2) AS spend_90d_amount,
       min(age)::INT AS recency_days, max(age)::INT AS tenure_days, main_channel
FROM {{plans/extracted_customers}}
LEFT JOIN sales USING (customer_id)
LEFT JOIN channels USING (customer_id)
WHERE extracted_at = (SELECT max(extracted_at) FROM customer_extracts
                      WHERE extracted_at < TIMESTAMP '2025-10-01')
GROUP BY ALL
