SELECT d.day_of_week, d.day_name, count(DISTINCT f.order_id) AS n_orders,
       CAST(COALESCE(sum(TRY_CAST(f.item_price AS DECIMAL(18,2))), 0) AS DOUBLE) AS gmv, CAST(sum(TRY_CAST(f.item_price AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(count(f.item_price), 0) AS avg_item_price
FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id GROUP BY d.day_of_week, d.day_name
