WITH source_failures AS (
    WITH checked AS (
        SELECT extracted_at AS part, 'raw_orders' AS table_name, * FROM order_extracts
        UNION ALL BY NAME
        SELECT extracted_at AS part, 'raw_customers' AS table_name, * FROM customer_extracts
    )
    SELECT part AS run_at, count(*) AS failed FROM {{contracts/failed_checks}} GROUP BY part
),
runs AS (
    SELECT run_at, row_number() OVER (ORDER BY run_at) AS n
    FROM {{plans/warehouse_runs}} ANTI JOIN source_failures USING (run_at)
),
history AS {{plans/customer_versions}},
dimensions AS (
    SELECT r.run_at AS part, md5(customer_id) AS customer_key, valid_from AS scd_valid_from, h.*
    FROM history h
    JOIN runs r ON opened_by <= r.run_at AND (closed_by IS NULL OR closed_by > r.run_at)
),
facts AS (
    SELECT r.run_at AS part, f.*
    FROM {{plans/delivered_facts}} f JOIN runs r ON f.is_loaded AND f.run_at <= r.run_at
    QUALIFY f.run_at = max(f.run_at) OVER (PARTITION BY r.run_at, order_id)
),
checked AS (
    SELECT * REPLACE (lower(email) AS email), first_name || ' ' || last_name AS full_name,
           segment AS customer_segment, tier AS customer_tier
    FROM (SELECT extracted_at AS part, 'stg_customers' AS table_name, * FROM customer_extracts
          UNION ALL BY NAME SELECT 'dim_customers' AS table_name, * FROM dimensions)
    UNION ALL BY NAME
    SELECT extracted_at AS part, 'stg_orders' AS table_name, *, channel AS order_channel,
           total_amount AS order_amount
    FROM order_extracts
    UNION ALL BY NAME
    SELECT 'fact_orders' AS table_name, * FROM facts
),
model_failures AS (
    SELECT part AS run_at, count(*) AS failed FROM {{contracts/failed_checks}} GROUP BY part
)
SELECT a.run_at,
       CASE WHEN s.failed > 0 THEN 'blocked' WHEN m.failed > 0 THEN 'failed'
            ELSE 'passed' END AS status,
       coalesce(s.failed, 0) AS failed_source_checks,
       CASE WHEN s.failed IS NULL THEN coalesce(m.failed, 0) END AS failed_model_checks,
       (SELECT count(*) FROM history WHERE opened_by <= a.run_at) AS history_rows,
       (SELECT count(*) FROM dimensions WHERE part = loaded.run_at) AS dimension_rows,
       (SELECT count(*) FROM facts WHERE part = loaded.run_at) AS fact_rows,
       coalesce((SELECT sum(order_amount) FROM facts WHERE part = loaded.run_at), 0)::DECIMAL(22, 2)
           AS fact_amount
FROM {{plans/warehouse_runs}} a
ASOF LEFT JOIN runs loaded ON a.run_at >= loaded.run_at
LEFT JOIN source_failures s ON s.run_at = a.run_at
LEFT JOIN model_failures m ON m.run_at = a.run_at
