SELECT 'item_price' AS measure, CAST(count(item_price) AS BIGINT) AS n, min(item_price) AS min, max(item_price) AS max, CAST(sum(TRY_CAST(item_price AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(count(item_price), 0) AS mean
FROM fact_sales HAVING count(item_price) > 0
UNION ALL
SELECT 'payment_value_allocated' AS measure, CAST(count(payment_value_allocated) AS BIGINT) AS n, min(payment_value_allocated) AS min, max(payment_value_allocated) AS max, CAST(sum(TRY_CAST(payment_value_allocated AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(count(payment_value_allocated), 0) AS mean
FROM fact_sales HAVING count(payment_value_allocated) > 0
