-- Rows written per report table by a refresh: the row counts of the eleven reports.
SELECT 'top10_items_report' AS report_name, COUNT(*) AS row_count FROM (
    -- The ten products with the largest quantity sold, with revenue and stored rating and reviews.
    SELECT p.product_id AS item_id, p.product_name AS item_name, p.product_category AS item_category,
           CAST(SUM(f.sale_quantity) AS BIGINT) AS total_quantity,
           CAST(SUM(f.sale_total_price) AS DOUBLE) AS total_revenue,
           CAST(p.product_rating AS DOUBLE) AS avg_score,
           CAST(p.product_reviews AS BIGINT) AS feedback_count
    FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
    GROUP BY p.product_id, p.product_name, p.product_category, p.product_rating, p.product_reviews
    ORDER BY total_quantity DESC NULLS LAST, item_id
    LIMIT 10
)
UNION ALL
SELECT 'revenue_by_item_group' AS report_name, COUNT(*) AS row_count FROM (
    -- Revenue, quantity and number of distinct sold products per product category.
    SELECT p.product_category AS item_category,
           CAST(SUM(f.sale_total_price) AS DOUBLE) AS total_revenue,
           CAST(SUM(f.sale_quantity) AS BIGINT) AS total_quantity,
           COUNT(DISTINCT p.product_id) AS item_count
    FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
    GROUP BY p.product_category
)
UNION ALL
SELECT 'top10_buyers_report' AS report_name, COUNT(*) AS row_count FROM (
    -- The ten customers who spent most.
    SELECT c.customer_id AS buyer_id,
           concat_ws(' ', c.customer_first_name, c.customer_last_name) AS full_name,
           c.customer_country AS country,
           CAST(SUM(f.sale_total_price) AS DOUBLE) AS total_spent,
           CAST(SUM(f.sale_total_price) AS DOUBLE) / NULLIF(COUNT(f.sale_total_price), 0) AS avg_transaction,
           COUNT(*) AS order_count
    FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id
    GROUP BY c.customer_id, c.customer_first_name, c.customer_last_name, c.customer_country
    ORDER BY total_spent DESC NULLS LAST, buyer_id
    LIMIT 10
)
UNION ALL
SELECT 'buyers_by_country_report' AS report_name, COUNT(*) AS row_count FROM (
    -- Number of distinct customers with at least one sale, per customer country.
    SELECT c.customer_country AS country, COUNT(DISTINCT c.customer_id) AS buyer_count
    FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id
    GROUP BY c.customer_country
)
UNION ALL
SELECT 'monthly_sales_analysis' AS report_name, COUNT(*) AS row_count FROM (
    -- Revenue, quantity and average sale amount per calendar month with sales, in time order.
    SELECT d.year AS year_num, d.month AS month_num,
           CAST(SUM(f.sale_total_price) AS DOUBLE) AS total_revenue,
           CAST(SUM(f.sale_quantity) AS BIGINT) AS total_quantity,
           CAST(SUM(f.sale_total_price) AS DOUBLE) / NULLIF(COUNT(f.sale_total_price), 0) AS avg_transaction_value
    FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id
    GROUP BY d.year, d.month
    ORDER BY year_num, month_num
)
UNION ALL
SELECT 'yearly_sales_analysis' AS report_name, COUNT(*) AS row_count FROM (
    -- Revenue and quantity per calendar year with sales, in year order.
    SELECT d.year AS year_num,
           CAST(SUM(f.sale_total_price) AS DOUBLE) AS total_revenue,
           CAST(SUM(f.sale_quantity) AS BIGINT) AS total_quantity
    FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id
    GROUP BY d.year
    ORDER BY year_num
)
UNION ALL
SELECT 'top5_outlets_report' AS report_name, COUNT(*) AS row_count FROM (
    -- The five stores with the largest revenue.
    SELECT s.store_id AS outlet_id, s.store_name AS outlet_name, s.store_city AS outlet_city,
           s.store_country AS outlet_country,
           CAST(SUM(f.sale_total_price) AS DOUBLE) AS total_revenue,
           CAST(SUM(f.sale_total_price) AS DOUBLE) / NULLIF(COUNT(f.sale_total_price), 0) AS avg_transaction,
           COUNT(*) AS order_count
    FROM fact_sales f JOIN dim_store s ON f.store_id = s.store_id
    GROUP BY s.store_id, s.store_name, s.store_city, s.store_country
    ORDER BY total_revenue DESC NULLS LAST, outlet_id
    LIMIT 5
)
UNION ALL
SELECT 'outlets_by_city_report' AS report_name, COUNT(*) AS row_count FROM (
    -- Revenue and number of sales per store city and country.
    SELECT s.store_city AS outlet_city, s.store_country AS outlet_country,
           CAST(SUM(f.sale_total_price) AS DOUBLE) AS total_revenue,
           COUNT(*) AS order_count
    FROM fact_sales f JOIN dim_store s ON f.store_id = s.store_id
    GROUP BY s.store_city, s.store_country
)
UNION ALL
SELECT 'top5_vendors_report' AS report_name, COUNT(*) AS row_count FROM (
    -- The five suppliers whose products earned most.
    SELECT v.supplier_id AS vendor_id, v.supplier_name AS vendor_name,
           v.supplier_country AS vendor_country,
           CAST(SUM(f.sale_total_price) AS DOUBLE) AS total_revenue,
           CAST(SUM(p.product_price) AS DOUBLE) / NULLIF(COUNT(p.product_price), 0) AS avg_item_price,
           COUNT(*) AS order_count
    FROM fact_sales f
    JOIN dim_product p ON f.product_id = p.product_id
    JOIN dim_supplier v ON p.supplier_id = v.supplier_id
    GROUP BY v.supplier_id, v.supplier_name, v.supplier_country
    ORDER BY total_revenue DESC NULLS LAST, vendor_id
    LIMIT 5
)
UNION ALL
SELECT 'vendors_by_country_report' AS report_name, COUNT(*) AS row_count FROM (
    -- Revenue and number of sales per supplier country, each sale credited to its product's supplier.
    SELECT v.supplier_country AS vendor_country,
           CAST(SUM(f.sale_total_price) AS DOUBLE) AS total_revenue,
           COUNT(*) AS order_count
    FROM fact_sales f
    JOIN dim_product p ON f.product_id = p.product_id
    JOIN dim_supplier v ON p.supplier_id = v.supplier_id
    GROUP BY v.supplier_country
)
UNION ALL
SELECT 'item_quality_analysis' AS report_name, COUNT(*) AS row_count FROM (
    -- Every product that sold, with stored rating and review count beside quantity and revenue.
    SELECT p.product_id AS item_id, p.product_name AS item_name, p.product_category AS item_category,
           CAST(p.product_rating AS DOUBLE) AS avg_score,
           CAST(p.product_reviews AS BIGINT) AS feedback_count,
           CAST(SUM(f.sale_quantity) AS BIGINT) AS total_quantity,
           CAST(SUM(f.sale_total_price) AS DOUBLE) AS total_revenue
    FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
    GROUP BY p.product_id, p.product_name, p.product_category, p.product_rating, p.product_reviews
)
