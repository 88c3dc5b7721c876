-- Product dimension: one member per typed product id, attributes and supplier from its first
-- row; the supplier key is that row's (name, city) member, a NULL city never matching.
-- Tolerant typing: numbers are sign, digits and an optional fraction (integers, truncated)
-- or also an exponent (decimals, rounded half away from zero); dates are M/D/YYYY; else NULL.
WITH typed AS (
  SELECT load_file, load_line, COALESCE(TRY_CAST(regexp_extract(load_file, '\((\d+)\)\.csv$', 1) AS INTEGER), 0) AS file_no,
    CASE WHEN regexp_full_match(regexp_replace(sale_product_id, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(regexp_extract(regexp_replace(sale_product_id, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '^([+-]?)', 1) || '0' || regexp_extract(regexp_replace(sale_product_id, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '^[+-]?(\d*)', 1) AS BIGINT) END AS sale_product_id,
    product_name AS product_name,
    product_category AS product_category,
    CASE WHEN regexp_full_match(regexp_replace(product_price, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(product_price, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(10,2)) END AS product_price,
    CASE WHEN regexp_full_match(regexp_replace(product_quantity, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(regexp_extract(regexp_replace(product_quantity, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '^([+-]?)', 1) || '0' || regexp_extract(regexp_replace(product_quantity, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '^[+-]?(\d*)', 1) AS INTEGER) END AS product_quantity,
    CASE WHEN regexp_full_match(regexp_replace(product_weight, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(product_weight, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(10,2)) END AS product_weight,
    product_color AS product_color,
    product_size AS product_size,
    product_brand AS product_brand,
    product_material AS product_material,
    product_description AS product_description,
    CASE WHEN regexp_full_match(regexp_replace(product_rating, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(product_rating, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(4,2)) END AS product_rating,
    CASE WHEN regexp_full_match(regexp_replace(product_reviews, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(regexp_extract(regexp_replace(product_reviews, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '^([+-]?)', 1) || '0' || regexp_extract(regexp_replace(product_reviews, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '^[+-]?(\d*)', 1) AS INTEGER) END AS product_reviews,
    CASE WHEN regexp_full_match(product_release_date, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(TRY_STRPTIME(product_release_date, '%m/%d/%Y') AS DATE) END AS product_release_date,
    CASE WHEN regexp_full_match(product_expiry_date, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(TRY_STRPTIME(product_expiry_date, '%m/%d/%Y') AS DATE) END AS product_expiry_date,
    pet_category AS pet_category,
    supplier_name AS supplier_name,
    supplier_contact AS supplier_contact,
    supplier_email AS supplier_email,
    supplier_phone AS supplier_phone,
    supplier_address AS supplier_address,
    supplier_city AS supplier_city,
    supplier_country AS supplier_country
  FROM sales_feed
),
suppliers AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY supplier_name, supplier_city NULLS FIRST) AS BIGINT) AS supplier_id,
         supplier_name, supplier_city
  FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY supplier_name, supplier_city ORDER BY file_no, load_file, load_line) AS rn
    FROM typed WHERE supplier_name IS NOT NULL AND supplier_name <> ''
  ) WHERE rn = 1
),
firsts AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY sale_product_id ORDER BY file_no, load_file, load_line) AS rn
  FROM typed WHERE sale_product_id IS NOT NULL
)
SELECT f.sale_product_id AS product_id, f.product_name, f.product_category, f.product_price, f.product_quantity, f.product_weight, f.product_color, f.product_size, f.product_brand, f.product_material, f.product_description, f.product_rating, f.product_reviews, f.product_release_date, f.product_expiry_date, f.pet_category, s.supplier_id
FROM firsts f
LEFT JOIN suppliers s ON s.supplier_name = f.supplier_name AND s.supplier_city = f.supplier_city
WHERE f.rn = 1
