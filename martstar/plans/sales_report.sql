k AS (
  SELECT CAST(COALESCE(sum(TRY_CAST(price AS DECIMAL(18,2))), 0) AS DOUBLE) AS gmv_raw,
         CAST(COALESCE((sum(TRY_CAST(payment_value AS DECIMAL(18,2)))), 0) AS DOUBLE) AS revenue_raw,
         count(DISTINCT order_id) AS total_orders,
         CAST(COALESCE(sum(TRY_CAST(freight_value AS DECIMAL(18,2))), 0) AS DOUBLE) AS freight_raw,
         count(DISTINCT CASE WHEN is_canceled THEN order_id END) AS n_canceled,
         count(DISTINCT CASE WHEN is_delivered THEN order_id END) AS n_delivered,
         count(DISTINCT CASE WHEN is_on_time THEN order_id END) AS n_on_time
  FROM wide_sales
),
kpi_row AS (SELECT round_even((gmv_raw) * 100, 0) / 100 + 0.0 AS gmv, round_even((revenue_raw) * 100, 0) / 100 + 0.0 AS revenue, CAST(total_orders AS BIGINT) AS total_orders,
       round_even((freight_raw) * 100, 0) / 100 + 0.0 AS total_freight,
       round_even(((CAST(n_canceled AS DOUBLE) / NULLIF(CAST(total_orders AS DOUBLE), 0)) * 100) * 100, 0) / 100 + 0.0 AS cancellation_rate,
       round_even(((CAST(n_on_time AS DOUBLE) / NULLIF(CAST(n_delivered AS DOUBLE), 0)) * 100) * 100, 0) / 100 + 0.0 AS on_time_delivery,
       round_even((revenue_raw / NULLIF(CAST(total_orders AS DOUBLE), 0)) * 100, 0) / 100 + 0.0 AS aov
FROM k),
fences AS (
  SELECT quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3 FROM wide_sales
),
outl AS (
  SELECT count(*) AS n FROM wide_sales w, fences f
  WHERE w.price < f.q1 - 1.5 * (f.q3 - f.q1) OR w.price > f.q3 + 1.5 * (f.q3 - f.q1)
),
dup AS (SELECT COALESCE(sum(k - 1), 0) AS n FROM (SELECT count(*) AS k FROM wide_sales GROUP BY order_id, order_item_id)),
zero AS (SELECT count(DISTINCT order_id) AS n FROM wide_sales WHERE payment_value = 0),
quality_rows AS (SELECT 'null_count' AS metric, 'order_id' AS "column", CAST(count_if(order_id IS NULL) AS DOUBLE) AS value FROM wide_sales
UNION ALL SELECT 'null_pct', 'order_id', round_even(((CAST(count_if(order_id IS NULL) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0)) * 100) * 100, 0) / 100 + 0.0 FROM wide_sales
UNION ALL SELECT 'null_count' AS metric, 'product_id' AS "column", CAST(count_if(product_id IS NULL) AS DOUBLE) AS value FROM wide_sales
UNION ALL SELECT 'null_pct', 'product_id', round_even(((CAST(count_if(product_id IS NULL) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0)) * 100) * 100, 0) / 100 + 0.0 FROM wide_sales
UNION ALL SELECT 'null_count' AS metric, 'price' AS "column", CAST(count_if(price IS NULL) AS DOUBLE) AS value FROM wide_sales
UNION ALL SELECT 'null_pct', 'price', round_even(((CAST(count_if(price IS NULL) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0)) * 100) * 100, 0) / 100 + 0.0 FROM wide_sales
UNION ALL SELECT 'null_count' AS metric, 'freight_value' AS "column", CAST(count_if(freight_value IS NULL) AS DOUBLE) AS value FROM wide_sales
UNION ALL SELECT 'null_pct', 'freight_value', round_even(((CAST(count_if(freight_value IS NULL) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0)) * 100) * 100, 0) / 100 + 0.0 FROM wide_sales
UNION ALL SELECT 'null_count' AS metric, 'payment_value' AS "column", CAST(count_if(payment_value IS NULL) AS DOUBLE) AS value FROM wide_sales
UNION ALL SELECT 'null_pct', 'payment_value', round_even(((CAST(count_if(payment_value IS NULL) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0)) * 100) * 100, 0) / 100 + 0.0 FROM wide_sales
UNION ALL SELECT 'null_count' AS metric, 'order_status' AS "column", CAST(count_if(order_status IS NULL) AS DOUBLE) AS value FROM wide_sales
UNION ALL SELECT 'null_pct', 'order_status', round_even(((CAST(count_if(order_status IS NULL) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0)) * 100) * 100, 0) / 100 + 0.0 FROM wide_sales
UNION ALL SELECT 'null_count' AS metric, 'order_purchase_timestamp' AS "column", CAST(count_if(order_purchase_timestamp IS NULL) AS DOUBLE) AS value FROM wide_sales
UNION ALL SELECT 'null_pct', 'order_purchase_timestamp', round_even(((CAST(count_if(order_purchase_timestamp IS NULL) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0)) * 100) * 100, 0) / 100 + 0.0 FROM wide_sales
UNION ALL SELECT 'null_count' AS metric, 'order_delivered_customer_date' AS "column", CAST(count_if(order_delivered_customer_date IS NULL) AS DOUBLE) AS value FROM wide_sales
UNION ALL SELECT 'null_pct', 'order_delivered_customer_date', round_even(((CAST(count_if(order_delivered_customer_date IS NULL) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0)) * 100) * 100, 0) / 100 + 0.0 FROM wide_sales
UNION ALL SELECT 'null_count' AS metric, 'order_estimated_delivery_date' AS "column", CAST(count_if(order_estimated_delivery_date IS NULL) AS DOUBLE) AS value FROM wide_sales
UNION ALL SELECT 'null_pct', 'order_estimated_delivery_date', round_even(((CAST(count_if(order_estimated_delivery_date IS NULL) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0)) * 100) * 100, 0) / 100 + 0.0 FROM wide_sales
UNION ALL SELECT 'null_count' AS metric, 'product_category_name_english' AS "column", CAST(count_if(product_category_name_english IS NULL) AS DOUBLE) AS value FROM wide_sales
UNION ALL SELECT 'null_pct', 'product_category_name_english', round_even(((CAST(count_if(product_category_name_english IS NULL) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0)) * 100) * 100, 0) / 100 + 0.0 FROM wide_sales
UNION ALL SELECT 'outlier_count', 'price', CAST((SELECT n FROM outl) AS DOUBLE)
UNION ALL SELECT 'outlier_pct', 'price', round_even(((CAST((SELECT n FROM outl) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0)) * 100) * 100, 0) / 100 + 0.0 FROM wide_sales
UNION ALL SELECT 'price_max', 'price', max(price) FROM wide_sales
UNION ALL SELECT 'price_mean', 'price', round_even((CAST(sum(TRY_CAST(price AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(count(price), 0)) * 100, 0) / 100 + 0.0 FROM wide_sales
UNION ALL SELECT 'duplicate_rows', '', CAST((SELECT n FROM dup) AS DOUBLE)
UNION ALL SELECT 'zero_payment_orders', '', CAST((SELECT n FROM zero) AS DOUBLE)),
price_row AS (SELECT round_even((CAST(sum(TRY_CAST(price AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(count(price), 0)) * 100, 0) / 100 + 0.0 AS price_mean, round_even((median(price)) * 100, 0) / 100 + 0.0 AS price_median,
       round_even((min(price)) * 100, 0) / 100 + 0.0 AS price_min, round_even((max(price)) * 100, 0) / 100 + 0.0 AS price_max, round_even((stddev_pop(price)) * 100, 0) / 100 + 0.0 AS price_std
FROM wide_sales)
SELECT 'kpi' AS section, 'gmv' AS metric, '' AS "column", CAST(gmv AS DOUBLE) AS value FROM kpi_row
UNION ALL SELECT 'kpi' AS section, 'revenue' AS metric, '' AS "column", CAST(revenue AS DOUBLE) AS value FROM kpi_row
UNION ALL SELECT 'kpi' AS section, 'total_orders' AS metric, '' AS "column", CAST(total_orders AS DOUBLE) AS value FROM kpi_row
UNION ALL SELECT 'kpi' AS section, 'total_freight' AS metric, '' AS "column", CAST(total_freight AS DOUBLE) AS value FROM kpi_row
UNION ALL SELECT 'kpi' AS section, 'cancellation_rate' AS metric, '' AS "column", CAST(cancellation_rate AS DOUBLE) AS value FROM kpi_row
UNION ALL SELECT 'kpi' AS section, 'on_time_delivery' AS metric, '' AS "column", CAST(on_time_delivery AS DOUBLE) AS value FROM kpi_row
UNION ALL SELECT 'kpi' AS section, 'aov' AS metric, '' AS "column", CAST(aov AS DOUBLE) AS value FROM kpi_row
UNION ALL SELECT 'quality', metric, "column", value FROM quality_rows
UNION ALL SELECT 'price', 'mean', 'price', price_mean FROM price_row
UNION ALL SELECT 'price', 'median', 'price', price_median FROM price_row
UNION ALL SELECT 'price', 'min', 'price', price_min FROM price_row
UNION ALL SELECT 'price', 'max', 'price', price_max FROM price_row
UNION ALL SELECT 'price', 'std', 'price', price_std FROM price_row
