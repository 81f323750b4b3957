SELECT 'dim_date' AS "table", CAST(count(*) AS BIGINT) AS n_rows FROM dim_date
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_seller', count(*) FROM dim_seller
UNION ALL SELECT 'dim_order', count(*) FROM dim_order
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
