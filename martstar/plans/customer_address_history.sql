bought AS (
  SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp AS t,
         {'z': c.customer_zip_code_prefix, 'c': c.customer_city, 's': c.customer_state} AS a
  FROM clean_orders o JOIN clean_customers c ON o.customer_id = c.customer_id
  WHERE c.customer_unique_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL
),
moves AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR a IS DISTINCT FROM lag(a) OVER w THEN 1 ELSE 0 END AS moved
  FROM bought WINDOW w AS (PARTITION BY customer_unique_id ORDER BY t, order_id)
),
stays AS (SELECT *, sum(moved) OVER (PARTITION BY customer_unique_id ORDER BY t, order_id) AS period FROM moves)
SELECT customer_unique_id, CAST(period AS BIGINT) AS period, any_value(a.z) AS customer_zip_code_prefix,
       any_value(a.c) AS customer_city, any_value(a.s) AS customer_state, min(t) AS valid_from,
       lead(min(t)) OVER (PARTITION BY customer_unique_id ORDER BY period) AS valid_to, count(*) AS n_orders
FROM stays GROUP BY customer_unique_id, period
