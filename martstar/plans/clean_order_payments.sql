SELECT * FROM clean_order_payments
