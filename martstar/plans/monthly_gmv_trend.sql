m AS (
  SELECT CAST(date_trunc('month', date_id) AS DATE) AS month, count(DISTINCT order_id) AS n_orders,
         CAST(COALESCE(sum(TRY_CAST(item_price AS DECIMAL(18,2))), 0) AS DOUBLE) AS gmv,
         CAST(COALESCE(sum(TRY_CAST(payment_value_allocated AS DECIMAL(18,2))), 0) AS DOUBLE) AS paid
  FROM fact_sales GROUP BY 1
)
SELECT month, n_orders, gmv, paid, paid / NULLIF(CAST(n_orders AS DOUBLE), 0) AS paid_per_order,
       ((gmv - lag(gmv) OVER (ORDER BY month)) / NULLIF(lag(gmv) OVER (ORDER BY month), 0)) * 100 AS gmv_growth_pct
FROM m
