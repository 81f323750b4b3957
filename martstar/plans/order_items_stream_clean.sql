SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value, _ord
FROM parsed_items
QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY _ord) = 1
