j AS (SELECT o.*, c.customer_unique_id FROM clean_orders o JOIN clean_customers c ON o.customer_id = c.customer_id
      WHERE c.customer_unique_id IS NOT NULL)
SELECT customer_unique_id, count(DISTINCT order_id) AS n_orders, min(order_purchase_timestamp) AS first_purchase,
       max(order_purchase_timestamp) AS last_purchase
FROM j GROUP BY customer_unique_id HAVING count(DISTINCT order_id) >= 2
