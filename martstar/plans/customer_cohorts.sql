active AS (
  SELECT DISTINCT c.customer_unique_id, CAST(date_trunc('month', f.date_id) AS DATE) AS month
  FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id
  WHERE c.customer_unique_id IS NOT NULL
),
firsts AS (SELECT customer_unique_id, min(month) AS cohort_month FROM active GROUP BY customer_unique_id),
per AS (
  SELECT f.cohort_month,
         CAST((year(a.month) * 12 + month(a.month)) - (year(f.cohort_month) * 12 + month(f.cohort_month)) AS INTEGER) AS months_since,
         count(*) AS n_buyers
  FROM active a JOIN firsts f ON a.customer_unique_id = f.customer_unique_id
  GROUP BY 1, 2
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month)
SELECT p.cohort_month, p.months_since, p.n_buyers, s.cohort_size,
       (CAST(p.n_buyers AS DOUBLE) / NULLIF(CAST(s.cohort_size AS DOUBLE), 0)) * 100 AS retention_pct
FROM per p JOIN sizes s ON p.cohort_month = s.cohort_month
