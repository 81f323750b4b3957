j AS (SELECT f.*, c.customer_unique_id FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id
      WHERE c.customer_unique_id IS NOT NULL)
SELECT customer_unique_id, count(DISTINCT order_id) AS n_orders, count(*) AS n_items,
       CAST(COALESCE(sum(TRY_CAST(payment_value_allocated AS DECIMAL(18,2))), 0) AS DOUBLE) AS total_paid, min(date_id) AS first_date, max(date_id) AS last_date
FROM j GROUP BY customer_unique_id
