SELECT order_id, customer_id, order_purchase_timestamp, order_estimated_delivery_date, order_delivered_customer_date,
       CAST(floor((epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400000000.0) AS BIGINT) AS days_late
FROM clean_orders
WHERE order_status = 'delivered' AND order_delivered_customer_date > order_estimated_delivery_date
