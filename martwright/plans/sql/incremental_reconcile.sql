WITH kept AS {{plans/fact_orders_incremental}},
refreshed AS {{plans/fact_orders_full_refresh}},
cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM (FROM kept UNION ALL FROM refreshed))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (order_id))))
),
changed AS (
    SELECT order_id, string_agg(column_name, ',' ORDER BY column_name) AS changed_columns
    FROM (SELECT order_id, column_name FROM (SELECT DISTINCT * FROM cells)
          GROUP BY ALL HAVING count(*) = 2)
    GROUP BY order_id
)
SELECT order_id,
       CASE WHEN k.order_key IS NULL THEN 'missing' WHEN r.order_key IS NULL THEN 'extra'
            ELSE 'changed' END AS difference,
       changed_columns, k.updated_at AS incremental_updated_at, r.updated_at AS refreshed_updated_at
FROM kept k FULL JOIN refreshed r USING (order_id) LEFT JOIN changed USING (order_id)
WHERE difference != 'changed' OR changed_columns IS NOT NULL
