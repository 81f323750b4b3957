g AS (
  SELECT seller_id, count(DISTINCT order_id) AS n_orders, count(*) AS n_items,
         CAST(COALESCE(sum(TRY_CAST(item_price AS DECIMAL(18,2))), 0) AS DOUBLE) AS gmv, CAST(COALESCE(sum(TRY_CAST(freight_value AS DECIMAL(18,2))), 0) AS DOUBLE) AS freight,
         count_if(is_canceled) AS n_canceled_items,
         count(DISTINCT CASE WHEN is_on_time THEN order_id END) AS n_on_time,
         count(DISTINCT CASE WHEN is_on_time IS NOT NULL THEN order_id END) AS n_known
  FROM fact_sales GROUP BY seller_id
)
SELECT g.seller_id, s.seller_state, g.n_orders, g.n_items, g.gmv, g.freight, g.n_canceled_items,
       (CAST(g.n_on_time AS DOUBLE) / NULLIF(CAST(g.n_known AS DOUBLE), 0)) * 100 AS on_time_pct
FROM g LEFT JOIN dim_seller s ON g.seller_id = s.seller_id
