-- Spend, average sale amount and number of sales for every customer who bought.
SELECT c.customer_id AS buyer_id,
       concat_ws(' ', c.customer_first_name, c.customer_last_name) AS full_name,
       c.customer_country AS country,
       CAST(SUM(f.sale_total_price) AS DOUBLE) AS total_spent,
       CAST(SUM(f.sale_total_price) AS DOUBLE) / NULLIF(COUNT(f.sale_total_price), 0) AS avg_transaction,
       COUNT(*) AS order_count
FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY c.customer_id, c.customer_first_name, c.customer_last_name, c.customer_country
