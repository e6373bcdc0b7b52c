WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(extracted_at)), max(extracted_at),
                                  INTERVAL 1 MONTH)) AS instant
    FROM customer_extracts
)
SELECT instant::DATE AS month_start, segment AS customer_segment, tier AS customer_tier,
       count(*) AS customer_count
FROM months
JOIN {{plans/snap_customers}} ON valid_from <= instant AND (valid_to IS NULL OR valid_to > instant)
GROUP BY ALL
