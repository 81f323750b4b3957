SELECT review_score, count(*) AS n_reviews,
       CAST(sum(epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) AS DOUBLE) / count(*) / 3600000000.0 AS avg_hours,
       max(epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 3600000000.0 AS max_hours
FROM clean_order_reviews
WHERE review_creation_date IS NOT NULL AND review_answer_timestamp IS NOT NULL GROUP BY review_score
