-- Every value of the raw orders and customers as text, with its row's key and update time.
SELECT 'raw_orders' AS table_name, *
FROM (SELECT order_id AS record_id, updated_at AS seen_at, COLUMNS(*)::VARCHAR FROM raw_orders)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (record_id, seen_at))))
UNION ALL
SELECT 'raw_customers', *
FROM (SELECT customer_id AS record_id, updated_at AS seen_at, COLUMNS(*)::VARCHAR FROM raw_customers)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (record_id, seen_at))))
