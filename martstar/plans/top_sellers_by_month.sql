g AS (
  SELECT CAST(date_trunc('month', date_id) AS DATE) AS month, seller_id, CAST(COALESCE(sum(TRY_CAST(item_price AS DECIMAL(18,2))), 0) AS DOUBLE) AS gmv
  FROM fact_sales GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY gmv DESC, seller_id ASC NULLS FIRST) AS rk FROM g)
SELECT month, CAST(rk AS INTEGER) AS rank, seller_id, gmv FROM r WHERE rk <= 10
