j AS (
  SELECT s.seller_state, c.customer_state, COALESCE(sum(CAST(f.item_price AS DECIMAL(28,2))), 0) AS gmv,
         COALESCE(sum(CAST(f.freight_value AS DECIMAL(28,2))), 0) AS freight
  FROM fact_sales f LEFT JOIN dim_seller s ON f.seller_id = s.seller_id JOIN dim_customer c ON f.customer_id = c.customer_id
  GROUP BY ALL
)
SELECT seller_state, customer_state, CAST(gmv AS DOUBLE) AS gmv, CAST(freight AS DOUBLE) AS freight,
       CAST(freight AS DOUBLE) / NULLIF(CAST(gmv AS DOUBLE), 0) AS freight_share
FROM j
