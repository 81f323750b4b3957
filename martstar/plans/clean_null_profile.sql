SELECT 'orders' AS "table", 'order_purchase_timestamp' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count_if(order_purchase_timestamp IS NULL) AS BIGINT) AS n_null,
       COALESCE((CAST(count_if(order_purchase_timestamp IS NULL) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0)) * 100, 0.0) AS null_pct FROM clean_orders
UNION ALL
SELECT 'orders' AS "table", 'order_delivered_customer_date' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count_if(order_delivered_customer_date IS NULL) AS BIGINT) AS n_null,
       COALESCE((CAST(count_if(order_delivered_customer_date IS NULL) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0)) * 100, 0.0) AS null_pct FROM clean_orders
UNION ALL
SELECT 'orders' AS "table", 'order_estimated_delivery_date' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count_if(order_estimated_delivery_date IS NULL) AS BIGINT) AS n_null,
       COALESCE((CAST(count_if(order_estimated_delivery_date IS NULL) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0)) * 100, 0.0) AS null_pct FROM clean_orders
UNION ALL
SELECT 'order_items' AS "table", 'price' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count_if(price IS NULL) AS BIGINT) AS n_null,
       COALESCE((CAST(count_if(price IS NULL) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0)) * 100, 0.0) AS null_pct FROM clean_order_items
UNION ALL
SELECT 'order_items' AS "table", 'freight_value' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count_if(freight_value IS NULL) AS BIGINT) AS n_null,
       COALESCE((CAST(count_if(freight_value IS NULL) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0)) * 100, 0.0) AS null_pct FROM clean_order_items
UNION ALL
SELECT 'order_items' AS "table", 'product_id' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count_if(product_id IS NULL) AS BIGINT) AS n_null,
       COALESCE((CAST(count_if(product_id IS NULL) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0)) * 100, 0.0) AS null_pct FROM clean_order_items
UNION ALL
SELECT 'order_items' AS "table", 'seller_id' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count_if(seller_id IS NULL) AS BIGINT) AS n_null,
       COALESCE((CAST(count_if(seller_id IS NULL) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0)) * 100, 0.0) AS null_pct FROM clean_order_items
UNION ALL
SELECT 'order_payments' AS "table", 'payment_value' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count_if(payment_value IS NULL) AS BIGINT) AS n_null,
       COALESCE((CAST(count_if(payment_value IS NULL) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0)) * 100, 0.0) AS null_pct FROM clean_order_payments
UNION ALL
SELECT 'order_payments' AS "table", 'payment_installments' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count_if(payment_installments IS NULL) AS BIGINT) AS n_null,
       COALESCE((CAST(count_if(payment_installments IS NULL) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0)) * 100, 0.0) AS null_pct FROM clean_order_payments
UNION ALL
SELECT 'order_reviews' AS "table", 'review_score' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count_if(review_score IS NULL) AS BIGINT) AS n_null,
       COALESCE((CAST(count_if(review_score IS NULL) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0)) * 100, 0.0) AS null_pct FROM clean_order_reviews
UNION ALL
SELECT 'products' AS "table", 'product_category_name' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count_if(product_category_name IS NULL) AS BIGINT) AS n_null,
       COALESCE((CAST(count_if(product_category_name IS NULL) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0)) * 100, 0.0) AS null_pct FROM clean_products
UNION ALL
SELECT 'products' AS "table", 'product_weight_g' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count_if(product_weight_g IS NULL) AS BIGINT) AS n_null,
       COALESCE((CAST(count_if(product_weight_g IS NULL) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0)) * 100, 0.0) AS null_pct FROM clean_products
UNION ALL
SELECT 'customers' AS "table", 'customer_city' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count_if(customer_city IS NULL) AS BIGINT) AS n_null,
       COALESCE((CAST(count_if(customer_city IS NULL) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0)) * 100, 0.0) AS null_pct FROM clean_customers
UNION ALL
SELECT 'customers' AS "table", 'customer_state' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count_if(customer_state IS NULL) AS BIGINT) AS n_null,
       COALESCE((CAST(count_if(customer_state IS NULL) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0)) * 100, 0.0) AS null_pct FROM clean_customers
UNION ALL
SELECT 'sellers' AS "table", 'seller_city' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count_if(seller_city IS NULL) AS BIGINT) AS n_null,
       COALESCE((CAST(count_if(seller_city IS NULL) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0)) * 100, 0.0) AS null_pct FROM clean_sellers
UNION ALL
SELECT 'sellers' AS "table", 'seller_state' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count_if(seller_state IS NULL) AS BIGINT) AS n_null,
       COALESCE((CAST(count_if(seller_state IS NULL) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0)) * 100, 0.0) AS null_pct FROM clean_sellers
