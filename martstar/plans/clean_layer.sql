SELECT 'customers' AS "table", CAST(count(*) AS BIGINT) AS n_rows FROM clean_customers
UNION ALL SELECT 'products', count(*) FROM clean_products
UNION ALL SELECT 'sellers', count(*) FROM clean_sellers
UNION ALL SELECT 'orders', count(*) FROM clean_orders
UNION ALL SELECT 'order_items', count(*) FROM clean_order_items
UNION ALL SELECT 'order_payments', count(*) FROM clean_order_payments
UNION ALL SELECT 'order_reviews', count(*) FROM clean_order_reviews
