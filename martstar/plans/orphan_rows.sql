SELECT 'order_items' AS "table", i.order_id, CAST(i.order_item_id AS VARCHAR) AS child_key FROM clean_order_items i
WHERE NOT EXISTS (SELECT 1 FROM clean_orders o WHERE o.order_id IS NOT DISTINCT FROM i.order_id)
UNION ALL
SELECT 'order_payments', p.order_id, CAST(p.payment_sequential AS VARCHAR) FROM clean_order_payments p
WHERE NOT EXISTS (SELECT 1 FROM clean_orders o WHERE o.order_id IS NOT DISTINCT FROM p.order_id)
UNION ALL
SELECT 'order_reviews', r.order_id, r.review_id FROM clean_order_reviews r
WHERE NOT EXISTS (SELECT 1 FROM clean_orders o WHERE o.order_id IS NOT DISTINCT FROM r.order_id)
