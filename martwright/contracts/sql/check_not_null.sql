SELECT table_name, column_name, record_id, seen_at AS updated_at
FROM {{contracts/source_cells}} JOIN {{contracts/declared_checks}} USING (table_name, column_name)
WHERE check_name = 'not_null' AND value IS NULL
