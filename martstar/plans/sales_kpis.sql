k AS (
  SELECT CAST(COALESCE(sum(TRY_CAST(price AS DECIMAL(18,2))), 0) AS DOUBLE) AS gmv_raw,
         CAST(COALESCE((sum(TRY_CAST(payment_value AS DECIMAL(18,2)))), 0) AS DOUBLE) AS revenue_raw,
         count(DISTINCT order_id) AS total_orders,
         CAST(COALESCE(sum(TRY_CAST(freight_value AS DECIMAL(18,2))), 0) AS DOUBLE) AS freight_raw,
         count(DISTINCT CASE WHEN is_canceled THEN order_id END) AS n_canceled,
         count(DISTINCT CASE WHEN is_delivered THEN order_id END) AS n_delivered,
         count(DISTINCT CASE WHEN is_on_time THEN order_id END) AS n_on_time
  FROM wide_sales
)
SELECT round_even((gmv_raw) * 100, 0) / 100 + 0.0 AS gmv, round_even((revenue_raw) * 100, 0) / 100 + 0.0 AS revenue, CAST(total_orders AS BIGINT) AS total_orders,
       round_even((freight_raw) * 100, 0) / 100 + 0.0 AS total_freight,
       round_even(((CAST(n_canceled AS DOUBLE) / NULLIF(CAST(total_orders AS DOUBLE), 0)) * 100) * 100, 0) / 100 + 0.0 AS cancellation_rate,
       round_even(((CAST(n_on_time AS DOUBLE) / NULLIF(CAST(n_delivered AS DOUBLE), 0)) * 100) * 100, 0) / 100 + 0.0 AS on_time_delivery,
       round_even((revenue_raw / NULLIF(CAST(total_orders AS DOUBLE), 0)) * 100, 0) / 100 + 0.0 AS aov
FROM k
