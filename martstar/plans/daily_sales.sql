SELECT date_id, count(DISTINCT order_id) AS n_orders, count(*) AS n_items,
       CAST(COALESCE(sum(TRY_CAST(item_price AS DECIMAL(18,2))), 0) AS DOUBLE) AS gmv, CAST(COALESCE(sum(TRY_CAST(freight_value AS DECIMAL(18,2))), 0) AS DOUBLE) AS freight, CAST(COALESCE(sum(TRY_CAST(payment_value_allocated AS DECIMAL(18,2))), 0) AS DOUBLE) AS payments
FROM fact_sales GROUP BY date_id
