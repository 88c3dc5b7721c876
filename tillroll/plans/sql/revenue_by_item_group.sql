-- Revenue, quantity and number of distinct sold products per product category.
SELECT p.product_category AS item_category,
       CAST(SUM(f.sale_total_price) AS DOUBLE) AS total_revenue,
       CAST(SUM(f.sale_quantity) AS BIGINT) AS total_quantity,
       COUNT(DISTINCT p.product_id) AS item_count
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.product_category
