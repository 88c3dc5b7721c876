-- Key values held by more than one row, for every declared primary or unique key.
SELECT 'dim_supplier' AS table_name, 'supplier_id' AS key_columns, CAST(supplier_id AS VARCHAR) AS key_value,
       COUNT(*) AS row_count
FROM dim_supplier WHERE supplier_id IS NOT NULL
GROUP BY supplier_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'dim_supplier' AS table_name, 'supplier_name,supplier_city' AS key_columns, CAST(supplier_name AS VARCHAR) || '|' || CAST(supplier_city AS VARCHAR) AS key_value,
       COUNT(*) AS row_count
FROM dim_supplier WHERE supplier_name IS NOT NULL AND supplier_city IS NOT NULL
GROUP BY supplier_name, supplier_city HAVING COUNT(*) > 1
UNION ALL
SELECT 'dim_customer' AS table_name, 'customer_id' AS key_columns, CAST(customer_id AS VARCHAR) AS key_value,
       COUNT(*) AS row_count
FROM dim_customer WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'dim_seller' AS table_name, 'seller_id' AS key_columns, CAST(seller_id AS VARCHAR) AS key_value,
       COUNT(*) AS row_count
FROM dim_seller WHERE seller_id IS NOT NULL
GROUP BY seller_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'dim_product' AS table_name, 'product_id' AS key_columns, CAST(product_id AS VARCHAR) AS key_value,
       COUNT(*) AS row_count
FROM dim_product WHERE product_id IS NOT NULL
GROUP BY product_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'dim_store' AS table_name, 'store_id' AS key_columns, CAST(store_id AS VARCHAR) AS key_value,
       COUNT(*) AS row_count
FROM dim_store WHERE store_id IS NOT NULL
GROUP BY store_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'dim_store' AS table_name, 'store_name,store_city' AS key_columns, CAST(store_name AS VARCHAR) || '|' || CAST(store_city AS VARCHAR) AS key_value,
       COUNT(*) AS row_count
FROM dim_store WHERE store_name IS NOT NULL AND store_city IS NOT NULL
GROUP BY store_name, store_city HAVING COUNT(*) > 1
UNION ALL
SELECT 'dim_date' AS table_name, 'date_id' AS key_columns, CAST(date_id AS VARCHAR) AS key_value,
       COUNT(*) AS row_count
FROM dim_date WHERE date_id IS NOT NULL
GROUP BY date_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'dim_date' AS table_name, 'full_date' AS key_columns, CAST(full_date AS VARCHAR) AS key_value,
       COUNT(*) AS row_count
FROM dim_date WHERE full_date IS NOT NULL
GROUP BY full_date HAVING COUNT(*) > 1
UNION ALL
SELECT 'fact_sales' AS table_name, 'sale_id' AS key_columns, CAST(sale_id AS VARCHAR) AS key_value,
       COUNT(*) AS row_count
FROM fact_sales WHERE sale_id IS NOT NULL
GROUP BY sale_id HAVING COUNT(*) > 1
