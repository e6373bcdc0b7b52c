SELECT * FROM {{models/current_orders}} WHERE order_status IS DISTINCT FROM 'cancelled'
