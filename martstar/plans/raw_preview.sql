SELECT * FROM na_order_items ORDER BY _ord LIMIT 5
