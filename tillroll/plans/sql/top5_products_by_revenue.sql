-- The five product names with the largest revenue; products sharing a name merge.
SELECT p.product_name,
       CAST(SUM(f.sale_quantity) AS BIGINT) AS quantity,
       CAST(SUM(f.sale_total_price) AS DOUBLE) AS revenue
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.product_name
ORDER BY revenue DESC NULLS LAST, p.product_name ASC NULLS LAST
LIMIT 5
