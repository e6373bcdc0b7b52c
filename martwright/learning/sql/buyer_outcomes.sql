-- The columns of the churn and spend predictions that are facts and not estimates.
SELECT customer_id, count(*) FILTER (day BETWEEN 0 AND 89) = 0 AS has_churned,
       coalesce(sum(total_amount) FILTER (day < 0), 0)::DECIMAL(22, 2) AS past_amount,
       coalesce(sum(total_amount) FILTER (day BETWEEN 0 AND 89), 0)::DECIMAL(22, 2) AS actual_amount
FROM (SELECT *, order_date - DATE '2025-10-01' AS day FROM {{models/current_sales}})
WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING min(day) < 0
