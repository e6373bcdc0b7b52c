-- The failing checks in each part of the enclosing statement's checked(part, table_name, ...).
WITH cells AS (
    SELECT part, table_name, column_name, value, count(*) AS n
    FROM (SELECT part, COLUMNS(* EXCLUDE (part))::VARCHAR FROM checked)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (part, table_name))))
    GROUP BY ALL
)
SELECT c.part, c.table_name, c.column_name, check_name,
       sum(if(check_name IN ('unique', 'accepted_values'), 1, c.n))::BIGINT AS failures,
       sum(c.n)::BIGINT AS failing_rows
FROM cells c
JOIN {{contracts/declared_checks}} USING (table_name, column_name)
LEFT JOIN {{contracts/accepted_codes}} a ON a.column_name = c.column_name AND a.code = c.value
LEFT JOIN cells parent ON parent.part = c.part AND parent.value = c.value
                      AND parent.table_name = 'dim_customers' AND parent.column_name = 'customer_key'
WHERE CASE WHEN c.value IS NULL THEN check_name = 'not_null'
           WHEN check_name = 'unique' THEN c.n > 1
           WHEN check_name = 'accepted_values' THEN a.code IS NULL
           WHEN check_name = 'relationships' THEN parent.value IS NULL
           WHEN check_name = 'positive' THEN TRY_CAST(c.value AS DECIMAL(12, 2)) <= 0 END
GROUP BY ALL
