SELECT * FROM clean_order_reviews
