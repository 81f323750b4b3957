ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id
           ORDER BY payment_value DESC NULLS LAST, payment_sequential ASC NULLS LAST) AS rn
  FROM clean_order_payments
)
SELECT order_id, payment_type, payment_installments, payment_value, payment_sequential FROM ranked WHERE rn = 1
