SELECT table_name, c.column_name, value AS bad_value, count(*) AS row_count,
       min(seen_at) AS first_seen_at, max(seen_at) AS last_seen_at
FROM {{contracts/source_cells}} c
ANTI JOIN {{contracts/accepted_codes}} a ON a.column_name = c.column_name AND a.code = c.value
WHERE c.column_name IN ('order_status', 'channel', 'segment', 'tier') AND value IS NOT NULL
GROUP BY ALL
