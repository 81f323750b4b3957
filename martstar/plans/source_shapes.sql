SELECT 'orders' AS "table", CAST(count(*) AS BIGINT) AS n_rows, 8 AS n_columns FROM raw_orders
UNION ALL SELECT 'order_items', count(*), 7 FROM raw_order_items
UNION ALL SELECT 'products', count(*), 7 FROM raw_products
UNION ALL SELECT 'product_category_translation', count(*), 2 FROM raw_category_translation
UNION ALL SELECT 'order_payments', count(*), 5 FROM raw_order_payments
