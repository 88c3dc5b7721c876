-- Customer dimension: one member per typed sale_customer_id, attributes from its first row in arrival order.
-- Tolerant typing: numbers are sign, digits and an optional fraction (integers, truncated)
-- or also an exponent (decimals, rounded half away from zero); dates are M/D/YYYY; else NULL.
WITH typed AS (
  SELECT load_file, load_line, COALESCE(TRY_CAST(regexp_extract(load_file, '\((\d+)\)\.csv$', 1) AS INTEGER), 0) AS file_no,
    CASE WHEN regexp_full_match(regexp_replace(sale_customer_id, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(regexp_extract(regexp_replace(sale_customer_id, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '^([+-]?)', 1) || '0' || regexp_extract(regexp_replace(sale_customer_id, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '^[+-]?(\d*)', 1) AS BIGINT) END AS sale_customer_id,
    customer_first_name AS customer_first_name,
    customer_last_name AS customer_last_name,
    CASE WHEN regexp_full_match(regexp_replace(customer_age, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(regexp_extract(regexp_replace(customer_age, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '^([+-]?)', 1) || '0' || regexp_extract(regexp_replace(customer_age, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '^[+-]?(\d*)', 1) AS INTEGER) END AS customer_age,
    customer_email AS customer_email,
    customer_country AS customer_country,
    customer_postal_code AS customer_postal_code,
    customer_pet_type AS customer_pet_type,
    customer_pet_name AS customer_pet_name,
    customer_pet_breed AS customer_pet_breed
  FROM sales_feed
),
firsts AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY sale_customer_id ORDER BY file_no, load_file, load_line) AS rn
  FROM typed WHERE sale_customer_id IS NOT NULL
)
SELECT sale_customer_id AS customer_id, customer_first_name, customer_last_name, customer_age, customer_email, customer_country, customer_postal_code, customer_pet_type, customer_pet_name, customer_pet_breed
FROM firsts WHERE rn = 1
