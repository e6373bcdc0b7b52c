SELECT date_trunc('month', order_date)::DATE AS month_start, category, subcategory,
       count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS unit_count,
       coalesce(sum(line_total), 0)::DECIMAL(22, 2) AS revenue_amount,
       coalesce(sum(line_total - quantity * cost_price::DECIMAL(24, 2)), 0)::DECIMAL(22, 2)
           AS margin_amount,
       count(*) FILTER (line_total IS NULL OR quantity IS NULL OR cost_price IS NULL) AS uncosted_lines
FROM {{models/current_order_items}}
JOIN {{models/current_sales}} USING (order_id)
LEFT JOIN {{models/current_products}} USING (product_id)
WHERE order_date IS NOT NULL
GROUP BY ALL
