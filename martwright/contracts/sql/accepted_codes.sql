SELECT column_name, unnest(codes) AS code
FROM (SELECT unnest(names) AS column_name, codes FROM (VALUES
    (['order_status'], ['pending', 'confirmed', 'shipped', 'delivered', 'cancelled']),
    (['channel', 'order_channel'], ['web', 'mobile', 'store', 'api']),
    (['segment', 'customer_segment'], ['B2B', 'B2C']),
    (['tier', 'customer_tier'], ['Bronze', 'Silver', 'Gold', 'Platinum'])) lists(names, codes))
