issues AS (
SELECT 'dwh.fact_sales' AS "table", 'row_count' AS "check", NULL AS "column", NULL AS side, CAST(0 AS BIGINT) AS n_rows, 'error' AS level, 'dwh.fact_sales is empty' AS detail WHERE (SELECT count(*) FROM fact_sales) = 0
UNION ALL
SELECT 'dwh.fact_sales' AS "table", 'null_key' AS "check", 'order_id' AS "column", NULL AS side, CAST((SELECT count_if(order_id IS NULL) FROM fact_sales) AS BIGINT) AS n_rows, 'error' AS level, 'order_id: ' || CAST((SELECT count_if(order_id IS NULL) FROM fact_sales) AS VARCHAR) || ' nulls (' || printf('%.1f', (SELECT count_if(order_id IS NULL) FROM fact_sales) / (SELECT count(*) FROM fact_sales) * 100) || '%)' AS detail WHERE (SELECT count_if(order_id IS NULL) FROM fact_sales) > 0
UNION ALL
SELECT 'dwh.fact_sales' AS "table", 'null_key' AS "check", 'order_item_id' AS "column", NULL AS side, CAST((SELECT count_if(order_item_id IS NULL) FROM fact_sales) AS BIGINT) AS n_rows, 'error' AS level, 'order_item_id: ' || CAST((SELECT count_if(order_item_id IS NULL) FROM fact_sales) AS VARCHAR) || ' nulls (' || printf('%.1f', (SELECT count_if(order_item_id IS NULL) FROM fact_sales) / (SELECT count(*) FROM fact_sales) * 100) || '%)' AS detail WHERE (SELECT count_if(order_item_id IS NULL) FROM fact_sales) > 0
UNION ALL
SELECT 'dwh.fact_sales' AS "table", 'null_key' AS "check", 'customer_id' AS "column", NULL AS side, CAST((SELECT count_if(customer_id IS NULL) FROM fact_sales) AS BIGINT) AS n_rows, 'error' AS level, 'customer_id: ' || CAST((SELECT count_if(customer_id IS NULL) FROM fact_sales) AS VARCHAR) || ' nulls (' || printf('%.1f', (SELECT count_if(customer_id IS NULL) FROM fact_sales) / (SELECT count(*) FROM fact_sales) * 100) || '%)' AS detail WHERE (SELECT count_if(customer_id IS NULL) FROM fact_sales) > 0
UNION ALL
SELECT 'dwh.fact_sales' AS "table", 'null_key' AS "check", 'product_id' AS "column", NULL AS side, CAST((SELECT count_if(product_id IS NULL) FROM fact_sales) AS BIGINT) AS n_rows, 'error' AS level, 'product_id: ' || CAST((SELECT count_if(product_id IS NULL) FROM fact_sales) AS VARCHAR) || ' nulls (' || printf('%.1f', (SELECT count_if(product_id IS NULL) FROM fact_sales) / (SELECT count(*) FROM fact_sales) * 100) || '%)' AS detail WHERE (SELECT count_if(product_id IS NULL) FROM fact_sales) > 0
UNION ALL
SELECT 'dwh.fact_sales' AS "table", 'null_key' AS "check", 'seller_id' AS "column", NULL AS side, CAST((SELECT count_if(seller_id IS NULL) FROM fact_sales) AS BIGINT) AS n_rows, 'error' AS level, 'seller_id: ' || CAST((SELECT count_if(seller_id IS NULL) FROM fact_sales) AS VARCHAR) || ' nulls (' || printf('%.1f', (SELECT count_if(seller_id IS NULL) FROM fact_sales) / (SELECT count(*) FROM fact_sales) * 100) || '%)' AS detail WHERE (SELECT count_if(seller_id IS NULL) FROM fact_sales) > 0
UNION ALL
SELECT 'dwh.fact_sales' AS "table", 'null_key' AS "check", 'date_id' AS "column", NULL AS side, CAST((SELECT count_if(date_id IS NULL) FROM fact_sales) AS BIGINT) AS n_rows, 'error' AS level, 'date_id: ' || CAST((SELECT count_if(date_id IS NULL) FROM fact_sales) AS VARCHAR) || ' nulls (' || printf('%.1f', (SELECT count_if(date_id IS NULL) FROM fact_sales) / (SELECT count(*) FROM fact_sales) * 100) || '%)' AS detail WHERE (SELECT count_if(date_id IS NULL) FROM fact_sales) > 0
UNION ALL
SELECT 'dwh.fact_sales' AS "table", 'range' AS "check", 'item_price' AS "column", 'min' AS side, CAST((SELECT count_if(item_price < 0) FROM fact_sales) AS BIGINT) AS n_rows, 'warn' AS level, 'item_price < 0: ' || CAST((SELECT count_if(item_price < 0) FROM fact_sales) AS VARCHAR) || ' rows' AS detail WHERE (SELECT count_if(item_price < 0) FROM fact_sales) > 0
UNION ALL
SELECT 'dwh.fact_sales' AS "table", 'range' AS "check", 'payment_value_allocated' AS "column", 'min' AS side, CAST((SELECT count_if(payment_value_allocated < 0) FROM fact_sales) AS BIGINT) AS n_rows, 'warn' AS level, 'payment_value_allocated < 0: ' || CAST((SELECT count_if(payment_value_allocated < 0) FROM fact_sales) AS VARCHAR) || ' rows' AS detail WHERE (SELECT count_if(payment_value_allocated < 0) FROM fact_sales) > 0
UNION ALL
SELECT 'dwh.fact_sales' AS "table", 'range' AS "check", 'freight_value' AS "column", 'min' AS side, CAST((SELECT count_if(freight_value < 0) FROM fact_sales) AS BIGINT) AS n_rows, 'warn' AS level, 'freight_value < 0: ' || CAST((SELECT count_if(freight_value < 0) FROM fact_sales) AS VARCHAR) || ' rows' AS detail WHERE (SELECT count_if(freight_value < 0) FROM fact_sales) > 0
UNION ALL
SELECT 'dwh.fact_sales' AS "table", 'referential_integrity' AS "check", 'customer_id' AS "column", NULL AS side, CAST((SELECT count(*) FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_id IS NOT DISTINCT FROM f.customer_id)) AS BIGINT) AS n_rows, 'error' AS level, 'customer_id: ' || CAST((SELECT count(*) FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_id IS NOT DISTINCT FROM f.customer_id)) AS VARCHAR) || ' rows without a match in dim_customer.customer_id' AS detail WHERE (SELECT count(*) FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_id IS NOT DISTINCT FROM f.customer_id)) > 0
UNION ALL
SELECT 'dwh.fact_sales' AS "table", 'referential_integrity' AS "check", 'product_id' AS "column", NULL AS side, CAST((SELECT count(*) FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_id IS NOT DISTINCT FROM f.product_id)) AS BIGINT) AS n_rows, 'error' AS level, 'product_id: ' || CAST((SELECT count(*) FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_id IS NOT DISTINCT FROM f.product_id)) AS VARCHAR) || ' rows without a match in dim_product.product_id' AS detail WHERE (SELECT count(*) FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_id IS NOT DISTINCT FROM f.product_id)) > 0
UNION ALL
SELECT 'dwh.fact_sales' AS "table", 'referential_integrity' AS "check", 'date_id' AS "column", NULL AS side, CAST((SELECT count(*) FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_id IS NOT DISTINCT FROM f.date_id)) AS BIGINT) AS n_rows, 'error' AS level, 'date_id: ' || CAST((SELECT count(*) FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_id IS NOT DISTINCT FROM f.date_id)) AS VARCHAR) || ' rows without a match in dim_date.date_id' AS detail WHERE (SELECT count(*) FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_id IS NOT DISTINCT FROM f.date_id)) > 0
UNION ALL
SELECT 'dwh.fact_sales' AS "table", 'retention' AS "check", NULL AS "column", NULL AS side, CAST((SELECT count(*) FROM fact_sales) AS BIGINT) AS n_rows, 'warn' AS level, 'only ' || printf('%.1f', COALESCE((CAST((SELECT count(*) FROM fact_sales) AS DOUBLE) / NULLIF(CAST((SELECT count(*) FROM clean_order_items) AS DOUBLE), 0)) * 100, 0.0)) || '% of clean order items reached the fact' AS detail WHERE COALESCE((CAST((SELECT count(*) FROM fact_sales) AS DOUBLE) / NULLIF(CAST((SELECT count(*) FROM clean_order_items) AS DOUBLE), 0)) * 100, 0.0) < 80 AND (SELECT count(*) FROM fact_sales) > 0
)
SELECT COALESCE(count_if(level = 'error'), 0) = 0 AS passed,
       CAST(COALESCE(count_if(level = 'error'), 0) AS BIGINT) AS n_errors,
       CAST(COALESCE(count_if(level = 'warn'), 0) AS BIGINT) AS n_warnings
FROM issues
