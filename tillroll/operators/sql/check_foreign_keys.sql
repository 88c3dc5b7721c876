-- References that point to no member, with the number of child rows holding each.
SELECT 'fact_sales.customer_id' AS reference, CAST(c.customer_id AS BIGINT) AS key_value, COUNT(*) AS row_count
FROM fact_sales c
WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer p WHERE p.customer_id = c.customer_id)
GROUP BY c.customer_id
UNION ALL
SELECT 'fact_sales.seller_id' AS reference, CAST(c.seller_id AS BIGINT) AS key_value, COUNT(*) AS row_count
FROM fact_sales c
WHERE c.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_seller p WHERE p.seller_id = c.seller_id)
GROUP BY c.seller_id
UNION ALL
SELECT 'fact_sales.product_id' AS reference, CAST(c.product_id AS BIGINT) AS key_value, COUNT(*) AS row_count
FROM fact_sales c
WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id = c.product_id)
GROUP BY c.product_id
UNION ALL
SELECT 'fact_sales.store_id' AS reference, CAST(c.store_id AS BIGINT) AS key_value, COUNT(*) AS row_count
FROM fact_sales c
WHERE c.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_store p WHERE p.store_id = c.store_id)
GROUP BY c.store_id
UNION ALL
SELECT 'fact_sales.date_id' AS reference, CAST(c.date_id AS BIGINT) AS key_value, COUNT(*) AS row_count
FROM fact_sales c
WHERE c.date_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date p WHERE p.date_id = c.date_id)
GROUP BY c.date_id
UNION ALL
SELECT 'dim_product.supplier_id' AS reference, CAST(c.supplier_id AS BIGINT) AS key_value, COUNT(*) AS row_count
FROM dim_product c
WHERE c.supplier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_supplier p WHERE p.supplier_id = c.supplier_id)
GROUP BY c.supplier_id
