WITH declared(table_name, column_name, declared_type) AS (VALUES
    ('bronze_orders', 'order_date', 'date'), ('bronze_orders', 'total_amount', 'decimal'),
    ('bronze_orders', 'created_at', 'timestamp'), ('bronze_orders', 'updated_at', 'timestamp'),
    ('bronze_customers', 'created_at', 'timestamp'), ('bronze_customers', 'updated_at', 'timestamp')
),
cells AS (
    SELECT 'bronze_orders' AS table_name, column_name, text, total_amount_value IS NOT NULL AS is_amount
    FROM {{models/landed_orders}}
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (order_date, created_at, updated_at, total_amount))
    UNION ALL
    SELECT 'bronze_customers', column_name, text, false FROM bronze_customers
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (created_at, updated_at))
),
judged AS (
    SELECT cells.*, if(column_name = 'total_amount', is_amount, value IS NOT NULL) AS fits
    FROM cells LEFT JOIN {{models/landed_times}} USING (text)
)
SELECT table_name, column_name, declared_type, count(fits) AS row_count,
       count(fits) - count(text) AS null_rows, count(text) FILTER (NOT fits) AS malformed_rows,
       min(text) FILTER (NOT fits) AS example_value, if(malformed_rows > 0, 'fail', 'pass') AS status
FROM declared LEFT JOIN judged USING (table_name, column_name)
GROUP BY 1, 2, 3
