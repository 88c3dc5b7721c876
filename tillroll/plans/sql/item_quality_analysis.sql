-- Every product that sold, with stored rating and review count beside quantity and revenue.
SELECT p.product_id AS item_id, p.product_name AS item_name, p.product_category AS item_category,
       CAST(p.product_rating AS DOUBLE) AS avg_score,
       CAST(p.product_reviews AS BIGINT) AS feedback_count,
       CAST(SUM(f.sale_quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(f.sale_total_price) AS DOUBLE) AS total_revenue
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.product_id, p.product_name, p.product_category, p.product_rating, p.product_reviews
