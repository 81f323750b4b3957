stages AS (
  SELECT date_trunc('month', order_purchase_timestamp) AS m, unnest([
           {'stage': 'approval', 'hours': epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp)},
           {'stage': 'handling', 'hours': epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at)},
           {'stage': 'transport', 'hours': epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date)}
         ], recursive := true)
  FROM clean_orders WHERE order_purchase_timestamp IS NOT NULL
)
SELECT CAST(m AS DATE) AS month, stage, count(*) AS n_orders, avg(hours / 3.6e9) AS avg_hours,
       quantile_cont(hours / 3.6e9, 0.5) AS median_hours, quantile_cont(hours / 3.6e9, 0.9) AS p90_hours
FROM stages WHERE hours IS NOT NULL GROUP BY m, stage
