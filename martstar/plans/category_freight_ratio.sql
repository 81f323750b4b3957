cat AS (SELECT DISTINCT product_id, product_category_name FROM dim_product),
j AS (SELECT f.*, c.product_category_name FROM fact_sales f LEFT JOIN cat c ON f.product_id = c.product_id),
g AS (SELECT product_category_name, count(*) AS n_items, CAST(COALESCE(sum(TRY_CAST(item_price AS DECIMAL(18,2))), 0) AS DOUBLE) AS gmv, CAST(COALESCE(sum(TRY_CAST(freight_value AS DECIMAL(18,2))), 0) AS DOUBLE) AS freight
      FROM j GROUP BY 1)
SELECT product_category_name, n_items, gmv, freight, freight / NULLIF(gmv, 0) AS freight_ratio FROM g
