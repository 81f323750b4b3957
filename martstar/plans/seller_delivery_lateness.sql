o AS (
  SELECT order_id, order_delivered_customer_date > order_estimated_delivery_date AS late,
         CAST(floor((epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400000000.0) AS BIGINT) AS days
  FROM clean_orders
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
),
p AS (SELECT DISTINCT f.seller_id, f.order_id FROM fact_sales f)
SELECT p.seller_id, count(*) AS n_delivered, count_if(o.late) AS n_late,
       (CAST(count_if(o.late) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0)) * 100 AS late_pct,
       avg(CASE WHEN o.late THEN o.days END) AS avg_days_late
FROM p JOIN o ON p.order_id = o.order_id GROUP BY p.seller_id
