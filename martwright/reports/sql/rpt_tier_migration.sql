WITH moves AS (
    SELECT customer_id, valid_from, lag(tier) OVER versions AS from_tier, tier AS to_tier,
           ['Bronze', 'Silver', 'Gold', 'Platinum'] AS scale
    FROM {{plans/snap_customers}}
    WINDOW versions AS (PARTITION BY customer_id ORDER BY valid_from)
    QUALIFY row_number() OVER versions > 1 AND from_tier IS DISTINCT FROM to_tier
)
SELECT date_trunc('quarter', valid_from)::DATE AS quarter_start, from_tier, to_tier,
       CASE sign(list_position(scale, to_tier) - list_position(scale, from_tier))
            WHEN 1 THEN 'up' WHEN -1 THEN 'down' ELSE 'other' END AS direction,
       count(*) AS move_count, count(DISTINCT customer_id) AS customer_count
FROM moves GROUP BY ALL
