-- Supplier dimension: one member per non-blank supplier name and city, attributes from the
-- member's first row in arrival order, keys 1..N by (name, city), NULL city first.
WITH typed AS (
  SELECT load_file, load_line, COALESCE(TRY_CAST(regexp_extract(load_file, '\((\d+)\)\.csv$', 1) AS INTEGER), 0) AS file_no,
    supplier_name AS supplier_name,
    supplier_contact AS supplier_contact,
    supplier_email AS supplier_email,
    supplier_phone AS supplier_phone,
    supplier_address AS supplier_address,
    supplier_city AS supplier_city,
    supplier_country AS supplier_country
  FROM sales_feed
),
firsts AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY supplier_name, supplier_city ORDER BY file_no, load_file, load_line) AS rn
  FROM typed WHERE supplier_name IS NOT NULL AND supplier_name <> ''
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY supplier_name, supplier_city NULLS FIRST) AS BIGINT) AS supplier_id,
       supplier_name, supplier_contact, supplier_email, supplier_phone, supplier_address, supplier_city, supplier_country
FROM firsts WHERE rn = 1
