SELECT _ord, 'order_purchase_timestamp' AS "column", order_id, order_purchase_timestamp AS value FROM na_orders
WHERE order_purchase_timestamp IS NOT NULL AND (CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?') THEN TRY_CAST(order_purchase_timestamp AS TIMESTAMP) END) IS NULL
UNION ALL
SELECT _ord, 'order_approved_at' AS "column", order_id, order_approved_at AS value FROM na_orders
WHERE order_approved_at IS NOT NULL AND (CASE WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?') THEN TRY_CAST(order_approved_at AS TIMESTAMP) END) IS NULL
UNION ALL
SELECT _ord, 'order_delivered_carrier_date' AS "column", order_id, order_delivered_carrier_date AS value FROM na_orders
WHERE order_delivered_carrier_date IS NOT NULL AND (CASE WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?') THEN TRY_CAST(order_delivered_carrier_date AS TIMESTAMP) END) IS NULL
UNION ALL
SELECT _ord, 'order_delivered_customer_date' AS "column", order_id, order_delivered_customer_date AS value FROM na_orders
WHERE order_delivered_customer_date IS NOT NULL AND (CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?') THEN TRY_CAST(order_delivered_customer_date AS TIMESTAMP) END) IS NULL
UNION ALL
SELECT _ord, 'order_estimated_delivery_date' AS "column", order_id, order_estimated_delivery_date AS value FROM na_orders
WHERE order_estimated_delivery_date IS NOT NULL AND (CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?') THEN TRY_CAST(order_estimated_delivery_date AS TIMESTAMP) END) IS NULL
