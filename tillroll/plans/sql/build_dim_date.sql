-- Date dimension: one member per observed parsed sale date, keys 1..N in date order.
-- Tolerant typing: numbers are sign, digits and an optional fraction (integers, truncated)
-- or also an exponent (decimals, rounded half away from zero); dates are M/D/YYYY; else NULL.
WITH typed AS (
  SELECT load_file, load_line, COALESCE(TRY_CAST(regexp_extract(load_file, '\((\d+)\)\.csv$', 1) AS INTEGER), 0) AS file_no,
    CASE WHEN regexp_full_match(sale_date, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(TRY_STRPTIME(sale_date, '%m/%d/%Y') AS DATE) END AS sale_date
  FROM sales_feed
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY full_date) AS BIGINT) AS date_id, full_date,
       CAST(day(full_date) AS INTEGER) AS day, CAST(month(full_date) AS INTEGER) AS month,
       CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter
FROM (SELECT DISTINCT sale_date AS full_date FROM typed WHERE sale_date IS NOT NULL)
