pay AS (
  SELECT order_id, CAST(COALESCE(sum(TRY_CAST(payment_value AS DECIMAL(18,2))), 0) AS DOUBLE) AS total_payment FROM clean_order_payments GROUP BY order_id
)
SELECT COALESCE(t.order_id, p.order_id) AS order_id, t.sum_prices, t.order_item_count, p.total_payment
FROM item_totals t FULL OUTER JOIN pay p ON t.order_id = p.order_id
