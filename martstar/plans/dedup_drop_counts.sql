SELECT 'customers' AS "table", (SELECT count(*) FROM na_customers WHERE customer_id IS NOT NULL AND customer_id <> '') - (SELECT count(*) FROM clean_customers) AS n_dropped
UNION ALL SELECT 'products', (SELECT count(*) FROM na_products WHERE product_id IS NOT NULL AND product_id <> '') - (SELECT count(*) FROM products_untranslated)
UNION ALL SELECT 'sellers', (SELECT count(*) FROM na_sellers WHERE seller_id IS NOT NULL AND seller_id <> '') - (SELECT count(*) FROM clean_sellers)
UNION ALL SELECT 'orders', (SELECT count(*) FROM na_orders WHERE order_id IS NOT NULL AND order_id <> '' AND customer_id IS NOT NULL AND customer_id <> '') - (SELECT count(*) FROM clean_orders)
UNION ALL SELECT 'order_items', (SELECT count(*) FROM parsed_items) - (SELECT count(*) FROM clean_order_items)
UNION ALL SELECT 'order_payments', (SELECT count(*) FROM parsed_payments) - (SELECT count(*) FROM clean_order_payments)
UNION ALL SELECT 'order_reviews', (SELECT count(*) FROM na_order_reviews WHERE review_id IS NOT NULL AND review_id <> '' AND order_id IS NOT NULL AND order_id <> '') - (SELECT count(*) FROM clean_order_reviews)
