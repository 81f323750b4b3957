cat AS (SELECT DISTINCT product_id, product_category_name FROM dim_product),
oc AS (SELECT DISTINCT f.order_id, c.product_category_name FROM fact_sales f LEFT JOIN cat c ON f.product_id = c.product_id)
SELECT oc.product_category_name, count(*) AS n_reviews, avg(r.review_score) AS avg_score
FROM oc JOIN clean_order_reviews r ON oc.order_id = r.order_id
WHERE r.review_score IS NOT NULL
GROUP BY oc.product_category_name
