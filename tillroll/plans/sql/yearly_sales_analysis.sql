-- Revenue and quantity per calendar year with sales, in year order.
SELECT d.year AS year_num,
       CAST(SUM(f.sale_total_price) AS DOUBLE) AS total_revenue,
       CAST(SUM(f.sale_quantity) AS BIGINT) AS total_quantity
FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id
GROUP BY d.year
ORDER BY year_num
