bought AS (
  SELECT DISTINCT f.order_id, p.product_category_name FROM fact_sales f LEFT JOIN dim_product p ON f.product_id = p.product_id
),
mix AS (
  SELECT b.product_category_name, p.payment_installments, count(*) AS n_payments, count(DISTINCT p.order_id) AS n_orders
  FROM clean_order_payments p JOIN bought b ON p.order_id = b.order_id
  WHERE p.payment_type = 'credit_card' GROUP BY ALL
)
SELECT product_category_name, payment_installments, n_payments, n_orders,
       100.0 * n_payments / sum(n_payments) OVER (PARTITION BY product_category_name) AS payment_pct
FROM mix
