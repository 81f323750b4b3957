cat AS (SELECT DISTINCT product_id, product_category_name FROM dim_product),
j AS (SELECT f.*, c.product_category_name FROM fact_sales f LEFT JOIN cat c ON f.product_id = c.product_id)
SELECT CAST(date_trunc('month', date_id) AS DATE) AS month, product_category_name, count(*) AS n_items,
       count(DISTINCT order_id) AS n_orders, CAST(COALESCE(sum(TRY_CAST(item_price AS DECIMAL(18,2))), 0) AS DOUBLE) AS gmv
FROM j GROUP BY 1, 2
