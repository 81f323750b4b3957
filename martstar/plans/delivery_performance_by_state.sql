d AS (
  SELECT o.*, c.customer_state,
         floor((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0) AS dd
  FROM clean_orders o LEFT JOIN clean_customers c ON o.customer_id = c.customer_id
  WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
    AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
)
SELECT customer_state, count(*) AS n_delivered, avg(dd) AS avg_delivery_days,
       count_if(order_delivered_customer_date > order_estimated_delivery_date) AS n_late,
       (CAST(count_if(order_delivered_customer_date > order_estimated_delivery_date) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0)) * 100 AS late_pct
FROM d GROUP BY customer_state
