c AS (SELECT (SELECT count(*) FROM clean_order_items) AS n_items, (SELECT count(*) FROM fact_sales) AS n_fact)
SELECT CAST(n_items AS BIGINT) AS n_items, CAST(n_fact AS BIGINT) AS n_fact,
       COALESCE((CAST(n_fact AS DOUBLE) / NULLIF(CAST(n_items AS DOUBLE), 0)) * 100, 0.0) AS retention_pct,
       COALESCE((CAST(n_fact AS DOUBLE) / NULLIF(CAST(n_items AS DOUBLE), 0)) * 100, 0.0) < 80 AS below_threshold
FROM c
