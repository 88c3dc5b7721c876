-- Revenue and number of sales per supplier country, each sale credited to its product's supplier.
SELECT v.supplier_country AS vendor_country,
       CAST(SUM(f.sale_total_price) AS DOUBLE) AS total_revenue,
       COUNT(*) AS order_count
FROM fact_sales f
JOIN dim_product p ON f.product_id = p.product_id
JOIN dim_supplier v ON p.supplier_id = v.supplier_id
GROUP BY v.supplier_country
