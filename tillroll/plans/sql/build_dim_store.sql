-- Store dimension: one member per non-blank store name and city, attributes from the
-- member's first row in arrival order, keys 1..N by (name, city), NULL city first.
WITH typed AS (
  SELECT load_file, load_line, COALESCE(TRY_CAST(regexp_extract(load_file, '\((\d+)\)\.csv$', 1) AS INTEGER), 0) AS file_no,
    store_name AS store_name,
    store_location AS store_location,
    store_city AS store_city,
    store_state AS store_state,
    store_country AS store_country,
    store_phone AS store_phone,
    store_email AS store_email
  FROM sales_feed
),
firsts AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY store_name, store_city ORDER BY file_no, load_file, load_line) AS rn
  FROM typed WHERE store_name IS NOT NULL AND store_name <> ''
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY store_name, store_city NULLS FIRST) AS BIGINT) AS store_id,
       store_name, store_location, store_city, store_state, store_country, store_phone, store_email
FROM firsts WHERE rn = 1
