SELECT segment AS customer_segment, tier AS customer_tier, count(*) AS customer_count,
       count(*) FILTER (order_count > 0) AS buyer_count,
       sum(spend)::DECIMAL(22, 2) AS total_spend_amount, max(spend) AS max_spend_amount,
       median(spend::DOUBLE) AS median_spend
FROM {{reports/customer_spend}} GROUP BY ALL
