SELECT 'order_items' AS "table", 'price' AS "column", 'min' AS side, CAST(0 AS DOUBLE) AS bound,
       CAST(count_if(COALESCE(price < 0, false)) AS BIGINT) AS n_violations, CAST(count(price) AS BIGINT) AS n_checked FROM clean_order_items
UNION ALL
SELECT 'order_items' AS "table", 'freight_value' AS "column", 'min' AS side, CAST(0 AS DOUBLE) AS bound,
       CAST(count_if(COALESCE(freight_value < 0, false)) AS BIGINT) AS n_violations, CAST(count(freight_value) AS BIGINT) AS n_checked FROM clean_order_items
UNION ALL
SELECT 'order_payments' AS "table", 'payment_value' AS "column", 'min' AS side, CAST(0 AS DOUBLE) AS bound,
       CAST(count_if(COALESCE(payment_value < 0, false)) AS BIGINT) AS n_violations, CAST(count(payment_value) AS BIGINT) AS n_checked FROM clean_order_payments
UNION ALL
SELECT 'order_payments' AS "table", 'payment_installments' AS "column", 'min' AS side, CAST(1 AS DOUBLE) AS bound,
       CAST(count_if(COALESCE(payment_installments < 1, false)) AS BIGINT) AS n_violations, CAST(count(payment_installments) AS BIGINT) AS n_checked FROM clean_order_payments
UNION ALL
SELECT 'order_reviews' AS "table", 'review_score' AS "column", 'min' AS side, CAST(1 AS DOUBLE) AS bound,
       CAST(count_if(COALESCE(review_score < 1, false)) AS BIGINT) AS n_violations, CAST(count(review_score) AS BIGINT) AS n_checked FROM clean_order_reviews
UNION ALL
SELECT 'order_reviews' AS "table", 'review_score' AS "column", 'max' AS side, CAST(5 AS DOUBLE) AS bound,
       CAST(count_if(COALESCE(review_score > 5, false)) AS BIGINT) AS n_violations, CAST(count(review_score) AS BIGINT) AS n_checked FROM clean_order_reviews
