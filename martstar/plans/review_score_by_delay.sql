SELECT CAST(least(greatest(delivery_delay_days, -30), 30) AS INTEGER) AS delay_days, count(*) AS n_reviews,
       avg(review_score) AS avg_score
FROM dim_order WHERE review_score IS NOT NULL AND delivery_delay_days IS NOT NULL GROUP BY 1
