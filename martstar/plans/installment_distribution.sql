SELECT payment_installments, count(*) AS n_payments, CAST(COALESCE(sum(TRY_CAST(payment_value AS DECIMAL(18,2))), 0) AS DOUBLE) AS total_value,
       CAST(sum(TRY_CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(count(payment_value), 0) AS avg_value
FROM clean_order_payments WHERE payment_type = 'credit_card' GROUP BY payment_installments
