SELECT order_item_count, count(DISTINCT order_id) AS n_orders FROM fact_sales GROUP BY order_item_count
