SELECT 'order_items' AS child_table, 'order_id' AS child_column, 'orders' AS parent_table, 'order_id' AS parent_column,
       CAST((SELECT count(*) FROM clean_order_items) AS BIGINT) AS n_child_rows,
       CAST(count(*) AS BIGINT) AS n_orphan_rows,
       CAST(count(DISTINCT COALESCE(order_id, '<null>')) AS BIGINT) AS n_orphan_values
FROM clean_order_items c WHERE NOT EXISTS (SELECT 1 FROM clean_orders o WHERE o.order_id IS NOT DISTINCT FROM c.order_id)
UNION ALL
SELECT 'order_payments' AS child_table, 'order_id' AS child_column, 'orders' AS parent_table, 'order_id' AS parent_column,
       CAST((SELECT count(*) FROM clean_order_payments) AS BIGINT) AS n_child_rows,
       CAST(count(*) AS BIGINT) AS n_orphan_rows,
       CAST(count(DISTINCT COALESCE(order_id, '<null>')) AS BIGINT) AS n_orphan_values
FROM clean_order_payments c WHERE NOT EXISTS (SELECT 1 FROM clean_orders o WHERE o.order_id IS NOT DISTINCT FROM c.order_id)
