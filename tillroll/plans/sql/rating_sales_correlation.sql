-- Pearson correlation between a sold product's stored rating and the quantity it sold.
WITH sold AS (
  SELECT product_id, SUM(sale_quantity) AS qty
  FROM fact_sales WHERE product_id IS NOT NULL GROUP BY product_id
), pairs AS (
  SELECT CAST(p.product_rating AS DOUBLE) AS x, CAST(s.qty AS DOUBLE) AS y
  FROM sold s JOIN dim_product p ON s.product_id = p.product_id
  WHERE p.product_rating IS NOT NULL AND s.qty IS NOT NULL
)
SELECT COUNT(*) AS pair_count,
       CASE WHEN COUNT(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN greatest(-1.0, least(1.0, covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y))))
       END AS correlation
FROM pairs
