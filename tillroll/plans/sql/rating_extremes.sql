-- The ten highest- and ten lowest-rated sold products, labelled and ranked.
WITH sold AS (
  SELECT p.product_id AS item_id, p.product_name AS item_name,
         CAST(p.product_rating AS DOUBLE) AS avg_score,
         CAST(SUM(f.sale_quantity) AS BIGINT) AS total_quantity
  FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
  WHERE p.product_rating IS NOT NULL
  GROUP BY p.product_id, p.product_name, p.product_rating
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY avg_score DESC, item_id) AS hi,
            ROW_NUMBER() OVER (ORDER BY avg_score ASC, item_id) AS lo
  FROM sold
)
SELECT 'highest' AS extreme, CAST(hi AS INTEGER) AS position, item_id, item_name, avg_score,
       total_quantity
FROM ranked WHERE hi <= 10
UNION ALL
SELECT 'lowest', CAST(lo AS INTEGER), item_id, item_name, avg_score, total_quantity
FROM ranked WHERE lo <= 10
