SELECT CAST(date_trunc('month', date_id) AS DATE) AS month, count(DISTINCT order_id) AS n_orders,
       count(DISTINCT CASE WHEN is_canceled THEN order_id END) AS n_canceled,
       (CAST(count(DISTINCT CASE WHEN is_canceled THEN order_id END) AS DOUBLE) / NULLIF(CAST(count(DISTINCT order_id) AS DOUBLE), 0)) * 100 AS cancel_pct
FROM fact_sales GROUP BY 1
