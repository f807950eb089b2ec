SELECT * FROM raw_orders WHERE order_status = 'delivered'
