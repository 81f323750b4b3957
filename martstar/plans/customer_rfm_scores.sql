sales AS (
  SELECT c.customer_unique_id AS p, f.order_id, f.date_id, f.payment_value_allocated AS v
  FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id WHERE c.customer_unique_id IS NOT NULL
),
people AS (
  SELECT p, CAST((SELECT max(date_id) FROM sales) - max(date_id) AS INTEGER) AS recency_days, count(DISTINCT order_id) AS n_orders,
         coalesce(sum(CAST(v AS DECIMAL(18,2))), 0) AS paid
  FROM sales GROUP BY p
)
SELECT p AS customer_unique_id, recency_days, n_orders, CAST(paid AS DOUBLE) AS total_paid,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER () AS INTEGER) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY paid) - 1) // count(*) OVER () AS INTEGER) AS m_score
FROM people
