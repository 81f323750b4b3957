reasons AS (
  SELECT i.order_id, i.order_item_id, i.price, list_filter([
           CASE WHEN o.order_id IS NULL THEN 'order' END,
           CASE WHEN o.order_id IS NOT NULL AND o.order_purchase_timestamp IS NULL THEN 'purchase_time' END,
           CASE WHEN i.order_id NOT IN (SELECT order_id FROM clean_order_payments) THEN 'payment' END,
           CASE WHEN coalesce((SELECT sum(CAST(s.price AS DECIMAL(18,2))) FROM clean_order_items s WHERE s.order_id = i.order_id), 0) <= 0 THEN 'price_total' END,
           CASE WHEN coalesce(i.product_id NOT IN (SELECT product_id FROM clean_products), true) THEN 'product' END,
           CASE WHEN o.order_id IS NOT NULL AND o.customer_id NOT IN (SELECT customer_id FROM clean_customers) THEN 'customer' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM clean_order_items i LEFT JOIN clean_orders o ON i.order_id = o.order_id
)
SELECT * FROM reasons WHERE len(reasons) > 0
