g AS (
  SELECT payment_type, count(*) AS n_payments, count(DISTINCT order_id) AS n_orders,
         COALESCE(sum(TRY_CAST(payment_value AS DECIMAL(18,2))), 0) AS tv
  FROM clean_order_payments GROUP BY payment_type
)
SELECT payment_type, n_payments, n_orders, CAST(tv AS DOUBLE) AS total_value,
       (CAST(tv AS DOUBLE) / NULLIF(CAST((SELECT sum(tv) FROM g) AS DOUBLE), 0)) * 100 AS value_pct
FROM g
