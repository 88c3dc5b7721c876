-- Number of sales and revenue per calendar month with sales, in time order.
SELECT d.year, d.month, COUNT(*) AS sales_count,
       CAST(SUM(f.sale_total_price) AS DOUBLE) AS total_revenue
FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id
GROUP BY d.year, d.month
ORDER BY d.year, d.month
