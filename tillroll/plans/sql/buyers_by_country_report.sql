-- Number of distinct customers with at least one sale, per customer country.
SELECT c.customer_country AS country, COUNT(DISTINCT c.customer_id) AS buyer_count
FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY c.customer_country
