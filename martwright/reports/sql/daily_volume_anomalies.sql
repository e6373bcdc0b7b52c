WITH channels AS (SELECT unnest(['web', 'mobile', 'store', 'api']) AS channel),
orders AS (FROM {{models/current_orders}} SEMI JOIN channels USING (channel)),
calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
    FROM orders
),
counts AS (
    SELECT order_date, channel AS order_channel, count(order_id) AS order_count
    FROM (SELECT order_date, unnest((SELECT list(channel) FROM channels)) AS channel FROM calendar)
    LEFT JOIN orders USING (order_date, channel)
    GROUP BY ALL
),
judged AS (
    SELECT *, median(order_count::DOUBLE) OVER weeks AS baseline_count FROM counts
    WINDOW weeks AS (PARTITION BY order_channel, dayofweek(order_date) ORDER BY order_date
                     ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER weeks = 8
)
SELECT *, if(order_count > baseline_count, 'spike', 'drop') AS anomaly FROM judged
WHERE baseline_count > 0 AND (order_count > 2 * baseline_count OR order_count < baseline_count / 2)
