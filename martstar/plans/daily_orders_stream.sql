SELECT CAST(order_purchase_timestamp AS DATE) AS purchase_date, count(*) AS n_orders,
       count_if(COALESCE(order_status = 'delivered', false)) AS n_delivered
FROM clean_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
