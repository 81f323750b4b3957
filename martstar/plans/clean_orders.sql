SELECT * FROM clean_orders
