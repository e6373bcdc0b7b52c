-- Every declared check with its outcome on the enclosing statement's checked rows.
SELECT table_name, column_name, check_name, coalesce(f.failures, 0) AS failures,
       coalesce(f.failing_rows, 0) AS failing_rows, if(f.failures IS NULL, 'pass', 'fail') AS status
FROM {{contracts/declared_checks}}
LEFT JOIN {{contracts/failed_checks}} f USING (table_name, column_name, check_name)
