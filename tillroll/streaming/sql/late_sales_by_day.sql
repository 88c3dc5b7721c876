-- Per broker day: messages, accepted ones, and accepted ones dated more than 30 days before
-- the receipt day or after it.
-- Admission as for the stream: messages decoded (malformed, empty, other or object), stream-cleaned (Python whitespace
-- stripped, cut to 500, empty as NULL; numbers parsed as floats and truncated; ids of 0 missing)
-- and admitted (missing product or date first, then any value outside its warehouse type).
WITH decoded AS (
  SELECT topic_partition, msg_offset, received_at, msg_value,
    CASE
      WHEN msg_value IS NULL OR NOT coalesce(json_valid(msg_value), false) THEN 'malformed'
      WHEN json_type(msg_value) IN ('OBJECT') AND json_extract(msg_value, '$') = '{}'::JSON THEN 'empty'
      WHEN json_type(msg_value) = 'ARRAY' AND json_array_length(msg_value) = 0 THEN 'empty'
      WHEN json_type(msg_value) = 'NULL' THEN 'empty'
      WHEN json_type(msg_value) = 'BOOLEAN' AND NOT CAST(msg_value AS BOOLEAN) THEN 'empty'
      WHEN json_type(msg_value) = 'VARCHAR' AND json_extract_string(msg_value, '$') = '' THEN 'empty'
      WHEN json_type(msg_value) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') AND TRY_CAST(msg_value AS DOUBLE) = 0 THEN 'empty'
      WHEN json_type(msg_value) = 'OBJECT' THEN 'object'
      ELSE 'other'
    END AS kind
  FROM feed_messages
),
fields AS (
  SELECT topic_partition, msg_offset, received_at, msg_value, kind,
    CASE WHEN kind = 'object' THEN CAST(len(json_keys(msg_value)) AS INTEGER) END AS field_count,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.id') END AS record_id,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.id') END AS f_id,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.customer_first_name') END AS f_customer_first_name,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.customer_last_name') END AS f_customer_last_name,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.customer_age') END AS f_customer_age,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.customer_email') END AS f_customer_email,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.customer_country') END AS f_customer_country,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.customer_postal_code') END AS f_customer_postal_code,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.customer_pet_type') END AS f_customer_pet_type,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.customer_pet_name') END AS f_customer_pet_name,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.customer_pet_breed') END AS f_customer_pet_breed,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.seller_first_name') END AS f_seller_first_name,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.seller_last_name') END AS f_seller_last_name,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.seller_email') END AS f_seller_email,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.seller_country') END AS f_seller_country,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.seller_postal_code') END AS f_seller_postal_code,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.product_name') END AS f_product_name,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.product_category') END AS f_product_category,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.product_price') END AS f_product_price,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.product_quantity') END AS f_product_quantity,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.sale_date') END AS f_sale_date,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.sale_customer_id') END AS f_sale_customer_id,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.sale_seller_id') END AS f_sale_seller_id,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.sale_product_id') END AS f_sale_product_id,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.sale_quantity') END AS f_sale_quantity,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.sale_total_price') END AS f_sale_total_price,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.store_name') END AS f_store_name,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.store_location') END AS f_store_location,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.store_city') END AS f_store_city,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.store_state') END AS f_store_state,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.store_country') END AS f_store_country,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.store_phone') END AS f_store_phone,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.store_email') END AS f_store_email,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.pet_category') END AS f_pet_category,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.product_weight') END AS f_product_weight,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.product_color') END AS f_product_color,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.product_size') END AS f_product_size,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.product_brand') END AS f_product_brand,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.product_material') END AS f_product_material,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.product_description') END AS f_product_description,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.product_rating') END AS f_product_rating,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.product_reviews') END AS f_product_reviews,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.product_release_date') END AS f_product_release_date,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.product_expiry_date') END AS f_product_expiry_date,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.supplier_name') END AS f_supplier_name,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.supplier_contact') END AS f_supplier_contact,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.supplier_email') END AS f_supplier_email,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.supplier_phone') END AS f_supplier_phone,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.supplier_address') END AS f_supplier_address,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.supplier_city') END AS f_supplier_city,
    CASE WHEN kind = 'object' THEN json_extract_string(msg_value, '$.supplier_country') END AS f_supplier_country
  FROM decoded
),
stripped AS (
  SELECT topic_partition, msg_offset, received_at, msg_value, kind, field_count, record_id, f_id AS id,
    regexp_replace(f_customer_first_name, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_customer_first_name,
    regexp_replace(f_customer_last_name, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_customer_last_name,
    regexp_replace(f_customer_age, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_customer_age,
    regexp_replace(f_customer_email, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_customer_email,
    regexp_replace(f_customer_country, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_customer_country,
    regexp_replace(f_customer_postal_code, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_customer_postal_code,
    regexp_replace(f_customer_pet_type, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_customer_pet_type,
    regexp_replace(f_customer_pet_name, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_customer_pet_name,
    regexp_replace(f_customer_pet_breed, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_customer_pet_breed,
    regexp_replace(f_seller_first_name, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_seller_first_name,
    regexp_replace(f_seller_last_name, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_seller_last_name,
    regexp_replace(f_seller_email, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_seller_email,
    regexp_replace(f_seller_country, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_seller_country,
    regexp_replace(f_seller_postal_code, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_seller_postal_code,
    regexp_replace(f_product_name, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_product_name,
    regexp_replace(f_product_category, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_product_category,
    regexp_replace(f_product_price, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_product_price,
    regexp_replace(f_product_quantity, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_product_quantity,
    regexp_replace(f_sale_date, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_sale_date,
    regexp_replace(f_sale_customer_id, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_sale_customer_id,
    regexp_replace(f_sale_seller_id, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_sale_seller_id,
    regexp_replace(f_sale_product_id, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_sale_product_id,
    regexp_replace(f_sale_quantity, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_sale_quantity,
    regexp_replace(f_sale_total_price, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_sale_total_price,
    regexp_replace(f_store_name, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_store_name,
    regexp_replace(f_store_location, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_store_location,
    regexp_replace(f_store_city, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_store_city,
    regexp_replace(f_store_state, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_store_state,
    regexp_replace(f_store_country, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_store_country,
    regexp_replace(f_store_phone, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_store_phone,
    regexp_replace(f_store_email, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_store_email,
    regexp_replace(f_pet_category, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_pet_category,
    regexp_replace(f_product_weight, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_product_weight,
    regexp_replace(f_product_color, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_product_color,
    regexp_replace(f_product_size, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_product_size,
    regexp_replace(f_product_brand, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_product_brand,
    regexp_replace(f_product_material, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_product_material,
    regexp_replace(f_product_description, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_product_description,
    regexp_replace(f_product_rating, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_product_rating,
    regexp_replace(f_product_reviews, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_product_reviews,
    regexp_replace(f_product_release_date, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_product_release_date,
    regexp_replace(f_product_expiry_date, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_product_expiry_date,
    regexp_replace(f_supplier_name, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_supplier_name,
    regexp_replace(f_supplier_contact, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_supplier_contact,
    regexp_replace(f_supplier_email, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_supplier_email,
    regexp_replace(f_supplier_phone, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_supplier_phone,
    regexp_replace(f_supplier_address, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_supplier_address,
    regexp_replace(f_supplier_city, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_supplier_city,
    regexp_replace(f_supplier_country, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_supplier_country
  FROM fields
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(t_customer_age, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') OR regexp_full_match(t_customer_age, '(?i)[+-]?(inf|infinity|nan)') THEN TRY_CAST(t_customer_age AS DOUBLE) END AS d_customer_age,
    CASE WHEN regexp_full_match(t_product_price, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') OR regexp_full_match(t_product_price, '(?i)[+-]?(inf|infinity|nan)') THEN TRY_CAST(t_product_price AS DOUBLE) END AS d_product_price,
    CASE WHEN regexp_full_match(t_product_quantity, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') OR regexp_full_match(t_product_quantity, '(?i)[+-]?(inf|infinity|nan)') THEN TRY_CAST(t_product_quantity AS DOUBLE) END AS d_product_quantity,
    CASE WHEN regexp_full_match(t_sale_customer_id, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') OR regexp_full_match(t_sale_customer_id, '(?i)[+-]?(inf|infinity|nan)') THEN TRY_CAST(t_sale_customer_id AS DOUBLE) END AS d_sale_customer_id,
    CASE WHEN regexp_full_match(t_sale_seller_id, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') OR regexp_full_match(t_sale_seller_id, '(?i)[+-]?(inf|infinity|nan)') THEN TRY_CAST(t_sale_seller_id AS DOUBLE) END AS d_sale_seller_id,
    CASE WHEN regexp_full_match(t_sale_product_id, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') OR regexp_full_match(t_sale_product_id, '(?i)[+-]?(inf|infinity|nan)') THEN TRY_CAST(t_sale_product_id AS DOUBLE) END AS d_sale_product_id,
    CASE WHEN regexp_full_match(t_sale_quantity, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') OR regexp_full_match(t_sale_quantity, '(?i)[+-]?(inf|infinity|nan)') THEN TRY_CAST(t_sale_quantity AS DOUBLE) END AS d_sale_quantity,
    CASE WHEN regexp_full_match(t_sale_total_price, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') OR regexp_full_match(t_sale_total_price, '(?i)[+-]?(inf|infinity|nan)') THEN TRY_CAST(t_sale_total_price AS DOUBLE) END AS d_sale_total_price,
    CASE WHEN regexp_full_match(t_product_weight, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') OR regexp_full_match(t_product_weight, '(?i)[+-]?(inf|infinity|nan)') THEN TRY_CAST(t_product_weight AS DOUBLE) END AS d_product_weight,
    CASE WHEN regexp_full_match(t_product_rating, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') OR regexp_full_match(t_product_rating, '(?i)[+-]?(inf|infinity|nan)') THEN TRY_CAST(t_product_rating AS DOUBLE) END AS d_product_rating,
    CASE WHEN regexp_full_match(t_product_reviews, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') OR regexp_full_match(t_product_reviews, '(?i)[+-]?(inf|infinity|nan)') THEN TRY_CAST(t_product_reviews AS DOUBLE) END AS d_product_reviews
  FROM stripped
),
cleaned AS (
  SELECT
    topic_partition,
    msg_offset,
    received_at,
    msg_value,
    kind,
    field_count,
    record_id,
    id,
    NULLIF(substr(t_customer_first_name, 1, 500), '') AS customer_first_name,
    NULLIF(substr(t_customer_last_name, 1, 500), '') AS customer_last_name,
    CASE WHEN (d_customer_age IS NOT NULL AND NOT isnan(d_customer_age) AND NOT isinf(d_customer_age)) THEN TRY_CAST(trunc(d_customer_age) AS INTEGER) END AS customer_age,
    NULLIF(substr(t_customer_email, 1, 500), '') AS customer_email,
    NULLIF(substr(t_customer_country, 1, 500), '') AS customer_country,
    NULLIF(substr(t_customer_postal_code, 1, 500), '') AS customer_postal_code,
    NULLIF(substr(t_customer_pet_type, 1, 500), '') AS customer_pet_type,
    NULLIF(substr(t_customer_pet_name, 1, 500), '') AS customer_pet_name,
    NULLIF(substr(t_customer_pet_breed, 1, 500), '') AS customer_pet_breed,
    NULLIF(substr(t_seller_first_name, 1, 500), '') AS seller_first_name,
    NULLIF(substr(t_seller_last_name, 1, 500), '') AS seller_last_name,
    NULLIF(substr(t_seller_email, 1, 500), '') AS seller_email,
    NULLIF(substr(t_seller_country, 1, 500), '') AS seller_country,
    NULLIF(substr(t_seller_postal_code, 1, 500), '') AS seller_postal_code,
    NULLIF(substr(t_product_name, 1, 500), '') AS product_name,
    NULLIF(substr(t_product_category, 1, 500), '') AS product_category,
    CASE WHEN (d_product_price IS NOT NULL AND NOT isnan(d_product_price) AND NOT isinf(d_product_price)) THEN TRY_CAST(t_product_price AS DECIMAL(10,2)) END AS product_price,
    CASE WHEN (d_product_quantity IS NOT NULL AND NOT isnan(d_product_quantity) AND NOT isinf(d_product_quantity)) THEN TRY_CAST(trunc(d_product_quantity) AS INTEGER) END AS product_quantity,
    CASE WHEN regexp_full_match(t_sale_date, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(TRY_STRPTIME(t_sale_date, '%m/%d/%Y') AS DATE) END AS sale_date,
    NULLIF(CASE WHEN (d_sale_customer_id IS NOT NULL AND NOT isnan(d_sale_customer_id) AND NOT isinf(d_sale_customer_id)) THEN TRY_CAST(trunc(d_sale_customer_id) AS BIGINT) END, 0) AS sale_customer_id,
    NULLIF(CASE WHEN (d_sale_seller_id IS NOT NULL AND NOT isnan(d_sale_seller_id) AND NOT isinf(d_sale_seller_id)) THEN TRY_CAST(trunc(d_sale_seller_id) AS BIGINT) END, 0) AS sale_seller_id,
    NULLIF(CASE WHEN (d_sale_product_id IS NOT NULL AND NOT isnan(d_sale_product_id) AND NOT isinf(d_sale_product_id)) THEN TRY_CAST(trunc(d_sale_product_id) AS BIGINT) END, 0) AS sale_product_id,
    CASE WHEN (d_sale_quantity IS NOT NULL AND NOT isnan(d_sale_quantity) AND NOT isinf(d_sale_quantity)) THEN TRY_CAST(trunc(d_sale_quantity) AS INTEGER) END AS sale_quantity,
    CASE WHEN (d_sale_total_price IS NOT NULL AND NOT isnan(d_sale_total_price) AND NOT isinf(d_sale_total_price)) THEN TRY_CAST(t_sale_total_price AS DECIMAL(12,2)) END AS sale_total_price,
    NULLIF(substr(t_store_name, 1, 500), '') AS store_name,
    NULLIF(substr(t_store_location, 1, 500), '') AS store_location,
    NULLIF(substr(t_store_city, 1, 500), '') AS store_city,
    NULLIF(substr(t_store_state, 1, 500), '') AS store_state,
    NULLIF(substr(t_store_country, 1, 500), '') AS store_country,
    NULLIF(substr(t_store_phone, 1, 500), '') AS store_phone,
    NULLIF(substr(t_store_email, 1, 500), '') AS store_email,
    NULLIF(substr(t_pet_category, 1, 500), '') AS pet_category,
    CASE WHEN (d_product_weight IS NOT NULL AND NOT isnan(d_product_weight) AND NOT isinf(d_product_weight)) THEN TRY_CAST(t_product_weight AS DECIMAL(10,2)) END AS product_weight,
    NULLIF(substr(t_product_color, 1, 500), '') AS product_color,
    NULLIF(substr(t_product_size, 1, 500), '') AS product_size,
    NULLIF(substr(t_product_brand, 1, 500), '') AS product_brand,
    NULLIF(substr(t_product_material, 1, 500), '') AS product_material,
    NULLIF(substr(t_product_description, 1, 500), '') AS product_description,
    CASE WHEN (d_product_rating IS NOT NULL AND NOT isnan(d_product_rating) AND NOT isinf(d_product_rating)) THEN TRY_CAST(t_product_rating AS DECIMAL(4,2)) END AS product_rating,
    CASE WHEN (d_product_reviews IS NOT NULL AND NOT isnan(d_product_reviews) AND NOT isinf(d_product_reviews)) THEN TRY_CAST(trunc(d_product_reviews) AS INTEGER) END AS product_reviews,
    CASE WHEN regexp_full_match(t_product_release_date, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(TRY_STRPTIME(t_product_release_date, '%m/%d/%Y') AS DATE) END AS product_release_date,
    CASE WHEN regexp_full_match(t_product_expiry_date, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(TRY_STRPTIME(t_product_expiry_date, '%m/%d/%Y') AS DATE) END AS product_expiry_date,
    NULLIF(substr(t_supplier_name, 1, 500), '') AS supplier_name,
    NULLIF(substr(t_supplier_contact, 1, 500), '') AS supplier_contact,
    NULLIF(substr(t_supplier_email, 1, 500), '') AS supplier_email,
    NULLIF(substr(t_supplier_phone, 1, 500), '') AS supplier_phone,
    NULLIF(substr(t_supplier_address, 1, 500), '') AS supplier_address,
    NULLIF(substr(t_supplier_city, 1, 500), '') AS supplier_city,
    NULLIF(substr(t_supplier_country, 1, 500), '') AS supplier_country,
    (coalesce(length(NULLIF(substr(t_customer_first_name, 1, 500), '')) > 100, false)
     OR coalesce(length(NULLIF(substr(t_customer_last_name, 1, 500), '')) > 100, false)
     OR (d_customer_age IS NOT NULL AND NOT isnan(d_customer_age) AND (NOT (d_customer_age IS NOT NULL AND NOT isnan(d_customer_age) AND NOT isinf(d_customer_age)) OR (CASE WHEN (d_customer_age IS NOT NULL AND NOT isnan(d_customer_age) AND NOT isinf(d_customer_age)) THEN TRY_CAST(trunc(d_customer_age) AS INTEGER) END) IS NULL))
     OR coalesce(length(NULLIF(substr(t_customer_email, 1, 500), '')) > 255, false)
     OR coalesce(length(NULLIF(substr(t_customer_country, 1, 500), '')) > 100, false)
     OR coalesce(length(NULLIF(substr(t_customer_postal_code, 1, 500), '')) > 20, false)
     OR coalesce(length(NULLIF(substr(t_customer_pet_type, 1, 500), '')) > 100, false)
     OR coalesce(length(NULLIF(substr(t_customer_pet_name, 1, 500), '')) > 100, false)
     OR coalesce(length(NULLIF(substr(t_customer_pet_breed, 1, 500), '')) > 100, false)
     OR coalesce(length(NULLIF(substr(t_seller_first_name, 1, 500), '')) > 100, false)
     OR coalesce(length(NULLIF(substr(t_seller_last_name, 1, 500), '')) > 100, false)
     OR coalesce(length(NULLIF(substr(t_seller_email, 1, 500), '')) > 255, false)
     OR coalesce(length(NULLIF(substr(t_seller_country, 1, 500), '')) > 100, false)
     OR coalesce(length(NULLIF(substr(t_seller_postal_code, 1, 500), '')) > 20, false)
     OR coalesce(length(NULLIF(substr(t_product_name, 1, 500), '')) > 255, false)
     OR coalesce(length(NULLIF(substr(t_product_category, 1, 500), '')) > 100, false)
     OR (d_product_price IS NOT NULL AND NOT isnan(d_product_price) AND (NOT (d_product_price IS NOT NULL AND NOT isnan(d_product_price) AND NOT isinf(d_product_price)) OR (CASE WHEN (d_product_price IS NOT NULL AND NOT isnan(d_product_price) AND NOT isinf(d_product_price)) THEN TRY_CAST(t_product_price AS DECIMAL(10,2)) END) IS NULL))
     OR (d_product_quantity IS NOT NULL AND NOT isnan(d_product_quantity) AND (NOT (d_product_quantity IS NOT NULL AND NOT isnan(d_product_quantity) AND NOT isinf(d_product_quantity)) OR (CASE WHEN (d_product_quantity IS NOT NULL AND NOT isnan(d_product_quantity) AND NOT isinf(d_product_quantity)) THEN TRY_CAST(trunc(d_product_quantity) AS INTEGER) END) IS NULL))
     OR false
     OR (d_sale_customer_id IS NOT NULL AND NOT isnan(d_sale_customer_id) AND (NOT (d_sale_customer_id IS NOT NULL AND NOT isnan(d_sale_customer_id) AND NOT isinf(d_sale_customer_id)) OR (CASE WHEN (d_sale_customer_id IS NOT NULL AND NOT isnan(d_sale_customer_id) AND NOT isinf(d_sale_customer_id)) THEN TRY_CAST(trunc(d_sale_customer_id) AS BIGINT) END) IS NULL))
     OR (d_sale_seller_id IS NOT NULL AND NOT isnan(d_sale_seller_id) AND (NOT (d_sale_seller_id IS NOT NULL AND NOT isnan(d_sale_seller_id) AND NOT isinf(d_sale_seller_id)) OR (CASE WHEN (d_sale_seller_id IS NOT NULL AND NOT isnan(d_sale_seller_id) AND NOT isinf(d_sale_seller_id)) THEN TRY_CAST(trunc(d_sale_seller_id) AS BIGINT) END) IS NULL))
     OR (d_sale_product_id IS NOT NULL AND NOT isnan(d_sale_product_id) AND (NOT (d_sale_product_id IS NOT NULL AND NOT isnan(d_sale_product_id) AND NOT isinf(d_sale_product_id)) OR (CASE WHEN (d_sale_product_id IS NOT NULL AND NOT isnan(d_sale_product_id) AND NOT isinf(d_sale_product_id)) THEN TRY_CAST(trunc(d_sale_product_id) AS BIGINT) END) IS NULL))
     OR (d_sale_quantity IS NOT NULL AND NOT isnan(d_sale_quantity) AND (NOT (d_sale_quantity IS NOT NULL AND NOT isnan(d_sale_quantity) AND NOT isinf(d_sale_quantity)) OR (CASE WHEN (d_sale_quantity IS NOT NULL AND NOT isnan(d_sale_quantity) AND NOT isinf(d_sale_quantity)) THEN TRY_CAST(trunc(d_sale_quantity) AS INTEGER) END) IS NULL))
     OR (d_sale_total_price IS NOT NULL AND NOT isnan(d_sale_total_price) AND (NOT (d_sale_total_price IS NOT NULL AND NOT isnan(d_sale_total_price) AND NOT isinf(d_sale_total_price)) OR (CASE WHEN (d_sale_total_price IS NOT NULL AND NOT isnan(d_sale_total_price) AND NOT isinf(d_sale_total_price)) THEN TRY_CAST(t_sale_total_price AS DECIMAL(12,2)) END) IS NULL))
     OR coalesce(length(NULLIF(substr(t_store_name, 1, 500), '')) > 255, false)
     OR coalesce(length(NULLIF(substr(t_store_location, 1, 500), '')) > 255, false)
     OR coalesce(length(NULLIF(substr(t_store_city, 1, 500), '')) > 100, false)
     OR coalesce(length(NULLIF(substr(t_store_state, 1, 500), '')) > 100, false)
     OR coalesce(length(NULLIF(substr(t_store_country, 1, 500), '')) > 100, false)
     OR coalesce(length(NULLIF(substr(t_store_phone, 1, 500), '')) > 50, false)
     OR coalesce(length(NULLIF(substr(t_store_email, 1, 500), '')) > 255, false)
     OR coalesce(length(NULLIF(substr(t_pet_category, 1, 500), '')) > 100, false)
     OR (d_product_weight IS NOT NULL AND NOT isnan(d_product_weight) AND (NOT (d_product_weight IS NOT NULL AND NOT isnan(d_product_weight) AND NOT isinf(d_product_weight)) OR (CASE WHEN (d_product_weight IS NOT NULL AND NOT isnan(d_product_weight) AND NOT isinf(d_product_weight)) THEN TRY_CAST(t_product_weight AS DECIMAL(10,2)) END) IS NULL))
     OR coalesce(length(NULLIF(substr(t_product_color, 1, 500), '')) > 100, false)
     OR coalesce(length(NULLIF(substr(t_product_size, 1, 500), '')) > 50, false)
     OR coalesce(length(NULLIF(substr(t_product_brand, 1, 500), '')) > 100, false)
     OR coalesce(length(NULLIF(substr(t_product_material, 1, 500), '')) > 100, false)
     OR false
     OR (d_product_rating IS NOT NULL AND NOT isnan(d_product_rating) AND (NOT (d_product_rating IS NOT NULL AND NOT isnan(d_product_rating) AND NOT isinf(d_product_rating)) OR (CASE WHEN (d_product_rating IS NOT NULL AND NOT isnan(d_product_rating) AND NOT isinf(d_product_rating)) THEN TRY_CAST(t_product_rating AS DECIMAL(4,2)) END) IS NULL))
     OR (d_product_reviews IS NOT NULL AND NOT isnan(d_product_reviews) AND (NOT (d_product_reviews IS NOT NULL AND NOT isnan(d_product_reviews) AND NOT isinf(d_product_reviews)) OR (CASE WHEN (d_product_reviews IS NOT NULL AND NOT isnan(d_product_reviews) AND NOT isinf(d_product_reviews)) THEN TRY_CAST(trunc(d_product_reviews) AS INTEGER) END) IS NULL))
     OR false
     OR false
     OR coalesce(length(NULLIF(substr(t_supplier_name, 1, 500), '')) > 255, false)
     OR coalesce(length(NULLIF(substr(t_supplier_contact, 1, 500), '')) > 255, false)
     OR coalesce(length(NULLIF(substr(t_supplier_email, 1, 500), '')) > 255, false)
     OR coalesce(length(NULLIF(substr(t_supplier_phone, 1, 500), '')) > 50, false)
     OR false
     OR coalesce(length(NULLIF(substr(t_supplier_city, 1, 500), '')) > 100, false)
     OR coalesce(length(NULLIF(substr(t_supplier_country, 1, 500), '')) > 100, false)) AS any_bad
  FROM parsed
),
admitted AS (
  SELECT *,
    CASE WHEN kind = 'malformed' THEN 'malformed_json'
         WHEN kind = 'empty' THEN 'empty_record'
         WHEN kind = 'other' THEN 'not_an_object'
         WHEN sale_product_id IS NULL OR sale_date IS NULL THEN 'missing_product_or_date'
         WHEN any_bad THEN 'domain_violation' END AS reason
  FROM cleaned
),
accepted AS (SELECT * FROM admitted WHERE reason IS NULL)
SELECT CAST(received_at AS DATE) AS received_day,
       COUNT(*) AS messages,
       COUNT(*) FILTER (WHERE reason IS NULL) AS accepted,
       COUNT(*) FILTER (WHERE reason IS NULL AND date_diff('day', sale_date, CAST(received_at AS DATE)) > 30) AS late_sales,
       CAST(SUM(sale_total_price) FILTER (WHERE reason IS NULL AND date_diff('day', sale_date, CAST(received_at AS DATE)) > 30) AS DOUBLE) AS late_revenue,
       COUNT(*) FILTER (WHERE reason IS NULL AND sale_date > CAST(received_at AS DATE)) AS future_sales
FROM admitted
GROUP BY CAST(received_at AS DATE)
ORDER BY received_day
