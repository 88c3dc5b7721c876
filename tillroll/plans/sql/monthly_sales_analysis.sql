-- Revenue, quantity and average sale amount per calendar month with sales, in time order.
SELECT d.year AS year_num, d.month AS month_num,
       CAST(SUM(f.sale_total_price) AS DOUBLE) AS total_revenue,
       CAST(SUM(f.sale_quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(f.sale_total_price) AS DOUBLE) / NULLIF(COUNT(f.sale_total_price), 0) AS avg_transaction_value
FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id
GROUP BY d.year, d.month
ORDER BY year_num, month_num
