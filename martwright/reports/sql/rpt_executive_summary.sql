SELECT (3 - bit_count(grouping(quarter_start, shipping_country, customer_segment)))::INT
           AS detail_level,
       quarter_start, shipping_country, customer_segment, count(*) AS order_count,
       count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS revenue_amount
FROM (SELECT s.*, date_trunc('quarter', order_date)::DATE AS quarter_start, segment AS customer_segment
      FROM {{models/current_sales}} s LEFT JOIN {{models/current_customers}} USING (customer_id))
GROUP BY ROLLUP (quarter_start, shipping_country, customer_segment)
