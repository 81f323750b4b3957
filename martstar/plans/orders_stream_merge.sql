ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _ord) AS rn FROM na_orders
  WHERE order_id IS NOT NULL AND order_id <> '' AND customer_id IS NOT NULL AND customer_id <> ''
)
SELECT c.*, r._ord FROM clean_orders c JOIN ranked r ON c.order_id = r.order_id AND r.rn = 1
