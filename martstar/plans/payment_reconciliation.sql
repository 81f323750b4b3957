it AS (
  SELECT order_id, count(*) AS n_items,
         COALESCE(sum(TRY_CAST(price AS DECIMAL(18,2))), 0) + COALESCE(sum(TRY_CAST(freight_value AS DECIMAL(18,2))), 0) AS items_total
  FROM clean_order_items GROUP BY order_id
),
pa AS (
  SELECT order_id, count(*) AS n_payments, COALESCE(sum(TRY_CAST(payment_value AS DECIMAL(18,2))), 0) AS paid_total
  FROM clean_order_payments GROUP BY order_id
),
b AS (
  SELECT COALESCE(it.order_id, pa.order_id) AS order_id, COALESCE(items_total, 0) AS it_, COALESCE(paid_total, 0) AS pt_,
         COALESCE(n_items, 0) AS n_items, COALESCE(n_payments, 0) AS n_payments
  FROM it FULL OUTER JOIN pa ON it.order_id = pa.order_id
)
SELECT order_id, CAST(it_ AS DOUBLE) AS items_total, CAST(pt_ AS DOUBLE) AS paid_total, CAST(pt_ - it_ AS DOUBLE) AS diff,
       CAST(n_items AS BIGINT) AS n_items, CAST(n_payments AS BIGINT) AS n_payments
FROM b WHERE pt_ - it_ <> 0
