-- Customers who came back, by month of their first purchase and calendar months since.
WITH bought AS (
  SELECT DISTINCT customer_id, date_trunc('month', full_date)::DATE AS month
  FROM fact_sales JOIN dim_date USING (date_id) WHERE customer_id IS NOT NULL
),
firsts AS (SELECT customer_id, min(month) AS cohort_month FROM bought GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month),
grid AS (
  SELECT cohort_month, cohort_size,
    unnest(generate_series(cohort_month, (SELECT max(month) FROM bought), INTERVAL 1 MONTH))::DATE AS month
  FROM sizes
),
active AS (SELECT cohort_month, month, count(*) AS buyers FROM bought JOIN firsts USING (customer_id) GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_after, cohort_size,
  coalesce(buyers, 0) AS active_buyers, coalesce(buyers, 0) / cohort_size AS retention
FROM grid LEFT JOIN active USING (cohort_month, month)
