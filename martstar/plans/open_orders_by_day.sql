tracked AS (
  SELECT CAST(order_purchase_timestamp AS DATE) AS bought, CAST(order_approved_at AS DATE) AS approved,
         CAST(order_delivered_carrier_date AS DATE) AS sent, CAST(order_delivered_customer_date AS DATE) AS arrived,
         CAST(order_estimated_delivery_date AS DATE) AS due
  FROM clean_orders
  WHERE order_purchase_timestamp IS NOT NULL AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
    AND NOT (coalesce(order_status, '') = 'delivered' AND order_delivered_customer_date IS NULL)
)
SELECT d.date_id, count(bought) AS n_open,
       count(*) FILTER (bought IS NOT NULL AND NOT coalesce(sent <= date_id, false) AND NOT coalesce(approved <= date_id, false)) AS n_approval,
       count(*) FILTER (bought IS NOT NULL AND NOT coalesce(sent <= date_id, false) AND approved <= date_id) AS n_handling,
       count(*) FILTER (sent <= date_id) AS n_transport, count(*) FILTER (due <= date_id) AS n_overdue
FROM dim_date d LEFT JOIN tracked t ON t.bought <= d.date_id AND NOT coalesce(t.arrived <= d.date_id, false)
GROUP BY d.date_id
