-- Revenue and number of sales per store city and country.
SELECT s.store_city AS outlet_city, s.store_country AS outlet_country,
       CAST(SUM(f.sale_total_price) AS DOUBLE) AS total_revenue,
       COUNT(*) AS order_count
FROM fact_sales f JOIN dim_store s ON f.store_id = s.store_id
GROUP BY s.store_city, s.store_country
