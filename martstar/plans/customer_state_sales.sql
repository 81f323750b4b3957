j AS (SELECT f.*, c.customer_unique_id, c.customer_state FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id)
SELECT customer_state, count(DISTINCT customer_unique_id) AS n_buyers, count(DISTINCT order_id) AS n_orders,
       CAST(COALESCE(sum(TRY_CAST(item_price AS DECIMAL(18,2))), 0) AS DOUBLE) AS gmv, CAST(COALESCE(sum(TRY_CAST(payment_value_allocated AS DECIMAL(18,2))), 0) AS DOUBLE) AS paid,
       CAST(COALESCE(sum(TRY_CAST(payment_value_allocated AS DECIMAL(18,2))), 0) AS DOUBLE) / NULLIF(count(DISTINCT order_id), 0) AS avg_paid_per_order
FROM j GROUP BY customer_state
