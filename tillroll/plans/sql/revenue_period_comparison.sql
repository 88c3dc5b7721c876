-- Monthly revenue beside the previous calendar month's revenue, with absolute and relative change.
WITH m AS (
  SELECT d.year, d.month, SUM(f.sale_total_price) AS revenue
  FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id
  GROUP BY d.year, d.month
)
SELECT m.year AS year_num, m.month AS month_num,
       CAST(m.revenue AS DOUBLE) AS total_revenue,
       CAST(p.revenue AS DOUBLE) AS prev_revenue,
       CAST(m.revenue - p.revenue AS DOUBLE) AS abs_change,
       CASE WHEN p.revenue <> 0
            THEN CAST(m.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END AS rel_change
FROM m LEFT JOIN m p ON p.year * 12 + p.month = m.year * 12 + m.month - 1
ORDER BY year_num, month_num
