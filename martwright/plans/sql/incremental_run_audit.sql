WITH runs AS {{plans/order_runs}},
orders AS {{plans/delivered_facts}},
judged AS (
    SELECT o.run_at, o.is_loaded, o.updated_at, s.order_id IS NOT NULL AS is_known,
           s.updated_at AS stored_at
    FROM orders o
    ASOF LEFT JOIN (FROM orders WHERE is_loaded) s ON s.order_id = o.order_id AND o.run_at > s.run_at
)
SELECT m.run_at, m.mark AS high_water_mark, count(is_loaded) AS source_orders,
       count(*) FILTER (is_loaded AND NOT is_known) AS inserted_orders,
       count(*) FILTER (is_loaded AND is_known) AS updated_orders,
       count(*) FILTER (NOT is_loaded AND NOT is_known) AS skipped_new,
       count(updated_at) FILTER (NOT is_loaded AND is_known
                                 AND (stored_at IS NULL OR updated_at > stored_at)) AS skipped_changes,
       sum(inserted_orders) OVER (ORDER BY m.run_at)::BIGINT AS fact_rows
FROM {{plans/high_water_marks}} m LEFT JOIN judged j ON j.run_at = m.run_at
GROUP BY m.run_at, m.mark
