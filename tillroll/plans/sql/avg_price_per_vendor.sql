-- Revenue, mean sold product price and number of sales for every supplier whose products sold.
SELECT v.supplier_id AS vendor_id, v.supplier_name AS vendor_name,
       v.supplier_country AS vendor_country,
       CAST(SUM(f.sale_total_price) AS DOUBLE) AS total_revenue,
       CAST(SUM(p.product_price) AS DOUBLE) / NULLIF(COUNT(p.product_price), 0) AS avg_item_price,
       COUNT(*) AS order_count
FROM fact_sales f
JOIN dim_product p ON f.product_id = p.product_id
JOIN dim_supplier v ON p.supplier_id = v.supplier_id
GROUP BY v.supplier_id, v.supplier_name, v.supplier_country
