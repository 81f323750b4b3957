SELECT order_id, count(*) AS n_rows FROM wide_sales WHERE payment_value = 0 GROUP BY order_id
