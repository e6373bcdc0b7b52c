SELECT customer_id, country, state, segment, tier, count(order_id) AS order_count,
       coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS spend
FROM {{models/current_customers}} LEFT JOIN {{models/current_sales}} USING (customer_id)
GROUP BY ALL
