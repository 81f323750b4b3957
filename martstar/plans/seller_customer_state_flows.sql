j AS (
  SELECT f.*, s.seller_state, c.customer_state FROM fact_sales f
  LEFT JOIN dim_seller s ON f.seller_id = s.seller_id JOIN dim_customer c ON f.customer_id = c.customer_id
)
SELECT seller_state, customer_state, count(*) AS n_items, CAST(COALESCE(sum(TRY_CAST(item_price AS DECIMAL(18,2))), 0) AS DOUBLE) AS gmv, CAST(COALESCE(sum(TRY_CAST(freight_value AS DECIMAL(18,2))), 0) AS DOUBLE) AS freight,
       CAST(sum(TRY_CAST(freight_value AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(count(freight_value), 0) AS avg_freight
FROM j GROUP BY seller_state, customer_state
