SELECT 'orders' AS "table", CAST(count(*) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT order_id FROM na_orders)) AS BIGINT) AS n_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM na_orders)) AS BIGINT) AS n_extra_key_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (_ord) FROM na_orders)) AS BIGINT) AS n_extra_record_rows
FROM na_orders
UNION ALL
SELECT 'order_items' AS "table", CAST(count(*) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM na_order_items)) AS BIGINT) AS n_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM na_order_items)) AS BIGINT) AS n_extra_key_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (_ord) FROM na_order_items)) AS BIGINT) AS n_extra_record_rows
FROM na_order_items
UNION ALL
SELECT 'order_payments' AS "table", CAST(count(*) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM na_order_payments)) AS BIGINT) AS n_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM na_order_payments)) AS BIGINT) AS n_extra_key_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (_ord) FROM na_order_payments)) AS BIGINT) AS n_extra_record_rows
FROM na_order_payments
UNION ALL
SELECT 'customers' AS "table", CAST(count(*) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT customer_id FROM na_customers)) AS BIGINT) AS n_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM na_customers)) AS BIGINT) AS n_extra_key_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (_ord) FROM na_customers)) AS BIGINT) AS n_extra_record_rows
FROM na_customers
UNION ALL
SELECT 'products' AS "table", CAST(count(*) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT product_id FROM na_products)) AS BIGINT) AS n_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT product_id FROM na_products)) AS BIGINT) AS n_extra_key_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (_ord) FROM na_products)) AS BIGINT) AS n_extra_record_rows
FROM na_products
UNION ALL
SELECT 'sellers' AS "table", CAST(count(*) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT seller_id FROM na_sellers)) AS BIGINT) AS n_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM na_sellers)) AS BIGINT) AS n_extra_key_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (_ord) FROM na_sellers)) AS BIGINT) AS n_extra_record_rows
FROM na_sellers
UNION ALL
SELECT 'product_category_translation' AS "table", CAST(count(*) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT product_category_name FROM na_translation)) AS BIGINT) AS n_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT product_category_name FROM na_translation)) AS BIGINT) AS n_extra_key_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (_ord) FROM na_translation)) AS BIGINT) AS n_extra_record_rows
FROM na_translation
UNION ALL
SELECT 'order_reviews' AS "table", CAST(count(*) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT review_id FROM na_order_reviews)) AS BIGINT) AS n_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT review_id FROM na_order_reviews)) AS BIGINT) AS n_extra_key_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (_ord) FROM na_order_reviews)) AS BIGINT) AS n_extra_record_rows
FROM na_order_reviews
