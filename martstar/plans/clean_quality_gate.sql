issues AS (
SELECT 'clean.customers' AS "table", 'row_count' AS "check", NULL AS "column", NULL AS side, CAST(0 AS BIGINT) AS n_rows, 'error' AS level, 'clean.customers is empty' AS detail WHERE (SELECT count(*) FROM clean_customers) = 0
UNION ALL
SELECT 'clean.products' AS "table", 'row_count' AS "check", NULL AS "column", NULL AS side, CAST(0 AS BIGINT) AS n_rows, 'error' AS level, 'clean.products is empty' AS detail WHERE (SELECT count(*) FROM clean_products) = 0
UNION ALL
SELECT 'clean.sellers' AS "table", 'row_count' AS "check", NULL AS "column", NULL AS side, CAST(0 AS BIGINT) AS n_rows, 'error' AS level, 'clean.sellers is empty' AS detail WHERE (SELECT count(*) FROM clean_sellers) = 0
UNION ALL
SELECT 'clean.orders' AS "table", 'row_count' AS "check", NULL AS "column", NULL AS side, CAST(0 AS BIGINT) AS n_rows, 'error' AS level, 'clean.orders is empty' AS detail WHERE (SELECT count(*) FROM clean_orders) = 0
UNION ALL
SELECT 'clean.order_items' AS "table", 'row_count' AS "check", NULL AS "column", NULL AS side, CAST(0 AS BIGINT) AS n_rows, 'error' AS level, 'clean.order_items is empty' AS detail WHERE (SELECT count(*) FROM clean_order_items) = 0
UNION ALL
SELECT 'clean.order_payments' AS "table", 'row_count' AS "check", NULL AS "column", NULL AS side, CAST(0 AS BIGINT) AS n_rows, 'error' AS level, 'clean.order_payments is empty' AS detail WHERE (SELECT count(*) FROM clean_order_payments) = 0
UNION ALL
SELECT 'clean.order_reviews' AS "table", 'row_count' AS "check", NULL AS "column", NULL AS side, CAST(0 AS BIGINT) AS n_rows, 'error' AS level, 'clean.order_reviews is empty' AS detail WHERE (SELECT count(*) FROM clean_order_reviews) = 0
UNION ALL
SELECT 'clean.order_items' AS "table", 'range' AS "check", 'price' AS "column", 'min' AS side, CAST((SELECT count_if(price < 0) FROM clean_order_items) AS BIGINT) AS n_rows, 'warn' AS level, 'price < 0: ' || CAST((SELECT count_if(price < 0) FROM clean_order_items) AS VARCHAR) || ' rows' AS detail WHERE (SELECT count_if(price < 0) FROM clean_order_items) > 0
UNION ALL
SELECT 'clean.order_items' AS "table", 'range' AS "check", 'freight_value' AS "column", 'min' AS side, CAST((SELECT count_if(freight_value < 0) FROM clean_order_items) AS BIGINT) AS n_rows, 'warn' AS level, 'freight_value < 0: ' || CAST((SELECT count_if(freight_value < 0) FROM clean_order_items) AS VARCHAR) || ' rows' AS detail WHERE (SELECT count_if(freight_value < 0) FROM clean_order_items) > 0
UNION ALL
SELECT 'clean.order_payments' AS "table", 'range' AS "check", 'payment_value' AS "column", 'min' AS side, CAST((SELECT count_if(payment_value < 0) FROM clean_order_payments) AS BIGINT) AS n_rows, 'warn' AS level, 'payment_value < 0: ' || CAST((SELECT count_if(payment_value < 0) FROM clean_order_payments) AS VARCHAR) || ' rows' AS detail WHERE (SELECT count_if(payment_value < 0) FROM clean_order_payments) > 0
UNION ALL
SELECT 'clean.order_payments' AS "table", 'range' AS "check", 'payment_installments' AS "column", 'min' AS side, CAST((SELECT count_if(payment_installments < 1) FROM clean_order_payments) AS BIGINT) AS n_rows, 'warn' AS level, 'payment_installments < 1: ' || CAST((SELECT count_if(payment_installments < 1) FROM clean_order_payments) AS VARCHAR) || ' rows' AS detail WHERE (SELECT count_if(payment_installments < 1) FROM clean_order_payments) > 0
UNION ALL
SELECT 'clean.order_reviews' AS "table", 'range' AS "check", 'review_score' AS "column", 'min' AS side, CAST((SELECT count_if(review_score < 1) FROM clean_order_reviews) AS BIGINT) AS n_rows, 'warn' AS level, 'review_score < 1: ' || CAST((SELECT count_if(review_score < 1) FROM clean_order_reviews) AS VARCHAR) || ' rows' AS detail WHERE (SELECT count_if(review_score < 1) FROM clean_order_reviews) > 0
UNION ALL
SELECT 'clean.order_reviews' AS "table", 'range' AS "check", 'review_score' AS "column", 'max' AS side, CAST((SELECT count_if(review_score > 5) FROM clean_order_reviews) AS BIGINT) AS n_rows, 'warn' AS level, 'review_score > 5: ' || CAST((SELECT count_if(review_score > 5) FROM clean_order_reviews) AS VARCHAR) || ' rows' AS detail WHERE (SELECT count_if(review_score > 5) FROM clean_order_reviews) > 0
UNION ALL
SELECT 'clean.order_items' AS "table", 'referential_integrity' AS "check", 'order_id' AS "column", NULL AS side, CAST((SELECT count(*) FROM clean_order_items c WHERE NOT EXISTS (SELECT 1 FROM clean_orders o WHERE o.order_id IS NOT DISTINCT FROM c.order_id)) AS BIGINT) AS n_rows, 'error' AS level, 'order_id: ' || CAST((SELECT count(*) FROM clean_order_items c WHERE NOT EXISTS (SELECT 1 FROM clean_orders o WHERE o.order_id IS NOT DISTINCT FROM c.order_id)) AS VARCHAR) || ' rows without a match in orders.order_id' AS detail WHERE (SELECT count(*) FROM clean_order_items c WHERE NOT EXISTS (SELECT 1 FROM clean_orders o WHERE o.order_id IS NOT DISTINCT FROM c.order_id)) > 0
UNION ALL
SELECT 'clean.order_payments' AS "table", 'referential_integrity' AS "check", 'order_id' AS "column", NULL AS side, CAST((SELECT count(*) FROM clean_order_payments c WHERE NOT EXISTS (SELECT 1 FROM clean_orders o WHERE o.order_id IS NOT DISTINCT FROM c.order_id)) AS BIGINT) AS n_rows, 'error' AS level, 'order_id: ' || CAST((SELECT count(*) FROM clean_order_payments c WHERE NOT EXISTS (SELECT 1 FROM clean_orders o WHERE o.order_id IS NOT DISTINCT FROM c.order_id)) AS VARCHAR) || ' rows without a match in orders.order_id' AS detail WHERE (SELECT count(*) FROM clean_order_payments c WHERE NOT EXISTS (SELECT 1 FROM clean_orders o WHERE o.order_id IS NOT DISTINCT FROM c.order_id)) > 0
)
SELECT COALESCE(count_if(level = 'error'), 0) = 0 AS passed,
       CAST(COALESCE(count_if(level = 'error'), 0) AS BIGINT) AS n_errors,
       CAST(COALESCE(count_if(level = 'warn'), 0) AS BIGINT) AS n_warnings
FROM issues
