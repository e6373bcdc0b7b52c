SELECT * FROM (
    SELECT *, false AS was_backfilled FROM {{plans/fact_orders_incremental}}
    UNION ALL
    SELECT *, true FROM {{plans/fact_orders_full_refresh}}
    WHERE order_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31')
QUALIFY was_backfilled = max(was_backfilled) OVER (PARTITION BY order_id)
