fences AS (
  SELECT quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3 FROM wide_sales
)
SELECT w.order_id, w.order_item_id, w.product_id, w.price
FROM wide_sales w, fences f
WHERE w.price < f.q1 - 1.5 * (f.q3 - f.q1) OR w.price > f.q3 + 1.5 * (f.q3 - f.q1)
