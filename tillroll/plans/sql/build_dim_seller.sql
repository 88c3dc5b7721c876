-- Seller dimension: one member per typed sale_seller_id, attributes from its first row in arrival order.
-- Tolerant typing: numbers are sign, digits and an optional fraction (integers, truncated)
-- or also an exponent (decimals, rounded half away from zero); dates are M/D/YYYY; else NULL.
WITH typed AS (
  SELECT load_file, load_line, COALESCE(TRY_CAST(regexp_extract(load_file, '\((\d+)\)\.csv$', 1) AS INTEGER), 0) AS file_no,
    CASE WHEN regexp_full_match(regexp_replace(sale_seller_id, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(regexp_extract(regexp_replace(sale_seller_id, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '^([+-]?)', 1) || '0' || regexp_extract(regexp_replace(sale_seller_id, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '^[+-]?(\d*)', 1) AS BIGINT) END AS sale_seller_id,
    seller_first_name AS seller_first_name,
    seller_last_name AS seller_last_name,
    seller_email AS seller_email,
    seller_country AS seller_country,
    seller_postal_code AS seller_postal_code
  FROM sales_feed
),
firsts AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY sale_seller_id ORDER BY file_no, load_file, load_line) AS rn
  FROM typed WHERE sale_seller_id IS NOT NULL
)
SELECT sale_seller_id AS seller_id, seller_first_name, seller_last_name, seller_email, seller_country, seller_postal_code
FROM firsts WHERE rn = 1
