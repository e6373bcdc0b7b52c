WITH orders AS (SELECT *, _ingest_timestamp::DATE AS ingest_day FROM {{models/landed_orders}}),
cells AS (
    SELECT ingest_day, column_name, text, total_amount_value AS amount FROM orders
    UNPIVOT INCLUDE NULLS (text FOR column_name IN
        (order_id, customer_id, order_date, order_status, channel, total_amount, created_at, updated_at))
),
verdicts(ingest_day, column_name, check_name, fails) AS (
    SELECT ingest_day, column_name, 'not_null', text IS NULL FROM cells
    UNION ALL
    SELECT ingest_day, c.column_name, 'accepted_values', text IS NOT NULL AND code IS NULL
    FROM cells c
    LEFT JOIN {{contracts/accepted_codes}} a ON a.column_name = c.column_name AND code = text
    WHERE c.column_name IN ('order_status', 'channel')
    UNION ALL
    SELECT ingest_day, column_name, 'well_formed', text IS NOT NULL AND value IS NULL
    FROM cells LEFT JOIN {{models/landed_times}} USING (text)
    WHERE column_name IN ('order_date', 'created_at', 'updated_at')
    UNION ALL
    SELECT ingest_day, column_name, unnest(['well_formed', 'positive']),
           unnest([text IS NOT NULL AND amount IS NULL, amount <= 0])
    FROM cells WHERE column_name = 'total_amount'
)
SELECT ingest_day, column_name, check_name, count(*) AS row_count,
       count(*) FILTER (fails) AS failing_rows, if(failing_rows = 0, 'pass', 'fail') AS status
FROM verdicts GROUP BY 1, 2, 3
