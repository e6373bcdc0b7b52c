WITH checked AS (
    SELECT extracted_at AS part, 'raw_orders' AS table_name, * FROM order_extracts
    UNION ALL BY NAME
    SELECT extracted_at AS part, 'raw_customers' AS table_name, * FROM customer_extracts
),
due AS (
    SELECT unnest((SELECT list(DISTINCT part) FROM checked)) AS part, *
    FROM {{contracts/declared_checks}} WHERE table_name IN ('raw_orders', 'raw_customers')
)
SELECT part AS extracted_at, table_name, column_name, check_name,
       coalesce(f.failures, 0) AS failures, coalesce(f.failing_rows, 0) AS failing_rows,
       if(f.failures IS NULL, 'pass', 'fail') AS status
FROM due LEFT JOIN {{contracts/failed_checks}} f USING (part, table_name, column_name, check_name)
