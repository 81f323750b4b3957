g AS (
  SELECT product_id, CAST(COALESCE(sum(TRY_CAST(item_price AS DECIMAL(18,2))), 0) AS DOUBLE) AS gmv, count(*) AS n_items, count(DISTINCT order_id) AS n_orders
  FROM fact_sales GROUP BY product_id
),
r AS (SELECT *, row_number() OVER (ORDER BY gmv DESC, product_id ASC NULLS FIRST) AS rk FROM g)
SELECT CAST(rk AS INTEGER) AS rank, product_id, gmv, n_items, n_orders FROM r WHERE rk <= 20
