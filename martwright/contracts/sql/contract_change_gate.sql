WITH checked AS (SELECT extracted_at AS part, 'raw_orders' AS table_name, * FROM order_extracts),
failed AS (
    SELECT part AS extracted_at, count(*) AS checks,
           bool_or(column_name = 'channel' AND check_name = 'accepted_values') AS channel_fails
    FROM {{contracts/failed_checks}} GROUP BY part
),
api AS (
    SELECT extracted_at, count(*) FILTER (channel = 'api') AS api_rows,
           count(*) FILTER (
               channel = 'api' AND copies = 1 AND order_id IS NOT NULL AND customer_id IS NOT NULL
               AND order_date IS NOT NULL AND total_amount IS NOT NULL AND created_at IS NOT NULL
               AND updated_at IS NOT NULL
               AND order_status IN ('pending', 'confirmed', 'shipped', 'delivered', 'cancelled')
           ) AS newly_failing_rows
    FROM (SELECT *, count(*) OVER (PARTITION BY extracted_at, order_id) AS copies FROM order_extracts)
    GROUP BY extracted_at
)
SELECT extracted_at, coalesce(checks, 0) AS current_failed_checks,
       current_failed_checks + (api_rows > 0 AND channel_fails IS NOT TRUE)::INT
           AS proposed_failed_checks,
       newly_failing_rows,
       CASE WHEN checks > 0 THEN 'already_blocked' WHEN api_rows > 0 THEN 'newly_blocked'
            ELSE 'passed' END AS verdict
FROM api LEFT JOIN failed USING (extracted_at)
