SELECT round_even((CAST(sum(TRY_CAST(price AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(count(price), 0)) * 100, 0) / 100 + 0.0 AS price_mean, round_even((median(price)) * 100, 0) / 100 + 0.0 AS price_median,
       round_even((min(price)) * 100, 0) / 100 + 0.0 AS price_min, round_even((max(price)) * 100, 0) / 100 + 0.0 AS price_max, round_even((stddev_pop(price)) * 100, 0) / 100 + 0.0 AS price_std
FROM wide_sales
