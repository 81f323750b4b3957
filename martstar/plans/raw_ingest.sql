SELECT 'orders' AS "table", CAST(count(*) AS BIGINT) AS n_rows FROM raw_orders
UNION ALL SELECT 'order_items', count(*) FROM raw_order_items
UNION ALL SELECT 'order_payments', count(*) FROM raw_order_payments
UNION ALL SELECT 'customers', count(*) FROM raw_customers
UNION ALL SELECT 'products', count(*) FROM raw_products
UNION ALL SELECT 'sellers', count(*) FROM raw_sellers
UNION ALL SELECT 'product_category_translation', count(*) FROM raw_category_translation
UNION ALL SELECT 'order_reviews', count(*) FROM raw_order_reviews
