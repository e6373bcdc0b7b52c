-- What the value clusters are learned from.
SELECT customer_id, (DATE '2026-01-01' - max(order_date))::INT AS recency_days,
       count(*) AS order_count, coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS spend_amount
FROM {{models/current_sales}}
WHERE customer_id IS NOT NULL AND order_date < DATE '2026-01-01'
GROUP BY customer_id
