-- Revenue, average sale amount and number of sales for every store that sold.
SELECT s.store_id AS outlet_id, s.store_name AS outlet_name, s.store_city AS outlet_city,
       s.store_country AS outlet_country,
       CAST(SUM(f.sale_total_price) AS DOUBLE) AS total_revenue,
       CAST(SUM(f.sale_total_price) AS DOUBLE) / NULLIF(COUNT(f.sale_total_price), 0) AS avg_transaction,
       COUNT(*) AS order_count
FROM fact_sales f JOIN dim_store s ON f.store_id = s.store_id
GROUP BY s.store_id, s.store_name, s.store_city, s.store_country
