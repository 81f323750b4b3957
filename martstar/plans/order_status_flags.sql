SELECT order_id,
       COALESCE(order_status = 'delivered', false) AS is_delivered,
       COALESCE(order_status IN ('canceled', 'unavailable'), false) AS is_canceled,
       order_delivered_customer_date <= order_estimated_delivery_date AS is_on_time,
       COALESCE(order_delivered_customer_date <= order_estimated_delivery_date, false) AS is_on_time_strict
FROM clean_orders
