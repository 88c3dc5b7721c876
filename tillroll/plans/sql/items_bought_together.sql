-- Pairs of products that a customer bought on one date, with basket counts and lift.
WITH items AS (
  SELECT DISTINCT customer_id, date_id, product_id FROM fact_sales
  WHERE customer_id IS NOT NULL AND date_id IS NOT NULL AND product_id IS NOT NULL
),
held AS (SELECT product_id, count(*) AS baskets FROM items GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS first_item_id, b.product_id AS second_item_id, count(*) AS basket_count
  FROM items a JOIN items b USING (customer_id, date_id)
  WHERE a.product_id < b.product_id GROUP BY ALL
)
SELECT first_item_id, second_item_id, basket_count, f.baskets AS first_baskets, s.baskets AS second_baskets,
  basket_count * (SELECT count(*)::DOUBLE FROM (SELECT DISTINCT customer_id, date_id FROM items))
    / (f.baskets::DOUBLE * s.baskets) AS lift
FROM pairs JOIN held f ON f.product_id = first_item_id JOIN held s ON s.product_id = second_item_id
