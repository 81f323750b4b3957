SELECT 'order_id' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count_if(order_id IS NULL) AS BIGINT) AS n_null,
       COALESCE((CAST(count_if(order_id IS NULL) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0)) * 100, 0.0) AS null_pct FROM fact_sales
UNION ALL
SELECT 'order_item_id' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count_if(order_item_id IS NULL) AS BIGINT) AS n_null,
       COALESCE((CAST(count_if(order_item_id IS NULL) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0)) * 100, 0.0) AS null_pct FROM fact_sales
UNION ALL
SELECT 'customer_id' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count_if(customer_id IS NULL) AS BIGINT) AS n_null,
       COALESCE((CAST(count_if(customer_id IS NULL) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0)) * 100, 0.0) AS null_pct FROM fact_sales
UNION ALL
SELECT 'product_id' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count_if(product_id IS NULL) AS BIGINT) AS n_null,
       COALESCE((CAST(count_if(product_id IS NULL) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0)) * 100, 0.0) AS null_pct FROM fact_sales
UNION ALL
SELECT 'seller_id' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count_if(seller_id IS NULL) AS BIGINT) AS n_null,
       COALESCE((CAST(count_if(seller_id IS NULL) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0)) * 100, 0.0) AS null_pct FROM fact_sales
UNION ALL
SELECT 'date_id' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count_if(date_id IS NULL) AS BIGINT) AS n_null,
       COALESCE((CAST(count_if(date_id IS NULL) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0)) * 100, 0.0) AS null_pct FROM fact_sales
