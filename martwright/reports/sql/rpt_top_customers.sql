SELECT country, state,
       row_number() OVER (PARTITION BY country, state ORDER BY spend DESC, customer_id)::INT
           AS spend_rank,
       customer_id, tier AS customer_tier, order_count, spend AS revenue_amount
FROM {{reports/customer_spend}} WHERE order_count > 0
QUALIFY spend_rank <= 10
