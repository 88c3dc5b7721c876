-- Staged values that break their warehouse column domain; NULL and '' never do.
SELECT DISTINCT load_file, load_line, column_name, rule FROM (
  SELECT load_file, load_line, 'customer_first_name' AS column_name,
     CASE WHEN length(customer_first_name) > 100 THEN 'too_long' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'customer_last_name' AS column_name,
     CASE WHEN length(customer_last_name) > 100 THEN 'too_long' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'customer_age' AS column_name,
     CASE WHEN customer_age IS NOT NULL AND customer_age <> '' AND NOT regexp_full_match(regexp_replace(customer_age, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'not_a_number'
          WHEN customer_age IS NOT NULL AND customer_age <> '' AND NOT coalesce((TRY_CAST(regexp_replace(customer_age, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(38,18)) = floor(TRY_CAST(regexp_replace(customer_age, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(38,18))) AND TRY_CAST(TRY_CAST(regexp_replace(customer_age, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(38,18)) AS INTEGER) IS NOT NULL), false) THEN 'out_of_range' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'customer_email' AS column_name,
     CASE WHEN length(customer_email) > 255 THEN 'too_long' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'customer_country' AS column_name,
     CASE WHEN length(customer_country) > 100 THEN 'too_long' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'customer_postal_code' AS column_name,
     CASE WHEN length(customer_postal_code) > 20 THEN 'too_long' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'customer_pet_type' AS column_name,
     CASE WHEN length(customer_pet_type) > 100 THEN 'too_long' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'customer_pet_name' AS column_name,
     CASE WHEN length(customer_pet_name) > 100 THEN 'too_long' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'customer_pet_breed' AS column_name,
     CASE WHEN length(customer_pet_breed) > 100 THEN 'too_long' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'seller_first_name' AS column_name,
     CASE WHEN length(seller_first_name) > 100 THEN 'too_long' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'seller_last_name' AS column_name,
     CASE WHEN length(seller_last_name) > 100 THEN 'too_long' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'seller_email' AS column_name,
     CASE WHEN length(seller_email) > 255 THEN 'too_long' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'seller_country' AS column_name,
     CASE WHEN length(seller_country) > 100 THEN 'too_long' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'seller_postal_code' AS column_name,
     CASE WHEN length(seller_postal_code) > 20 THEN 'too_long' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'product_name' AS column_name,
     CASE WHEN length(product_name) > 255 THEN 'too_long' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'product_category' AS column_name,
     CASE WHEN length(product_category) > 100 THEN 'too_long' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'product_price' AS column_name,
     CASE WHEN product_price IS NOT NULL AND product_price <> '' AND NOT regexp_full_match(regexp_replace(product_price, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'not_a_number'
          WHEN product_price IS NOT NULL AND product_price <> '' AND NOT coalesce(TRY_CAST(regexp_replace(product_price, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(10,2)) IS NOT NULL, false) THEN 'out_of_range' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'product_quantity' AS column_name,
     CASE WHEN product_quantity IS NOT NULL AND product_quantity <> '' AND NOT regexp_full_match(regexp_replace(product_quantity, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'not_a_number'
          WHEN product_quantity IS NOT NULL AND product_quantity <> '' AND NOT coalesce((TRY_CAST(regexp_replace(product_quantity, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(38,18)) = floor(TRY_CAST(regexp_replace(product_quantity, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(38,18))) AND TRY_CAST(TRY_CAST(regexp_replace(product_quantity, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(38,18)) AS INTEGER) IS NOT NULL), false) THEN 'out_of_range' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'sale_date' AS column_name,
     CASE WHEN sale_date IS NOT NULL AND sale_date <> '' AND NOT coalesce(regexp_full_match(sale_date, '\d{1,2}/\d{1,2}/\d{4}') AND TRY_STRPTIME(sale_date, '%m/%d/%Y') IS NOT NULL, false) THEN 'bad_date' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'sale_customer_id' AS column_name,
     CASE WHEN sale_customer_id IS NOT NULL AND sale_customer_id <> '' AND NOT regexp_full_match(regexp_replace(sale_customer_id, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'not_a_number'
          WHEN sale_customer_id IS NOT NULL AND sale_customer_id <> '' AND NOT coalesce((TRY_CAST(regexp_replace(sale_customer_id, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(38,18)) = floor(TRY_CAST(regexp_replace(sale_customer_id, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(38,18))) AND TRY_CAST(TRY_CAST(regexp_replace(sale_customer_id, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(38,18)) AS BIGINT) IS NOT NULL), false) THEN 'out_of_range' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'sale_seller_id' AS column_name,
     CASE WHEN sale_seller_id IS NOT NULL AND sale_seller_id <> '' AND NOT regexp_full_match(regexp_replace(sale_seller_id, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'not_a_number'
          WHEN sale_seller_id IS NOT NULL AND sale_seller_id <> '' AND NOT coalesce((TRY_CAST(regexp_replace(sale_seller_id, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(38,18)) = floor(TRY_CAST(regexp_replace(sale_seller_id, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(38,18))) AND TRY_CAST(TRY_CAST(regexp_replace(sale_seller_id, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(38,18)) AS BIGINT) IS NOT NULL), false) THEN 'out_of_range' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'sale_product_id' AS column_name,
     CASE WHEN sale_product_id IS NOT NULL AND sale_product_id <> '' AND NOT regexp_full_match(regexp_replace(sale_product_id, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'not_a_number'
          WHEN sale_product_id IS NOT NULL AND sale_product_id <> '' AND NOT coalesce((TRY_CAST(regexp_replace(sale_product_id, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(38,18)) = floor(TRY_CAST(regexp_replace(sale_product_id, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(38,18))) AND TRY_CAST(TRY_CAST(regexp_replace(sale_product_id, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(38,18)) AS BIGINT) IS NOT NULL), false) THEN 'out_of_range' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'sale_quantity' AS column_name,
     CASE WHEN sale_quantity IS NOT NULL AND sale_quantity <> '' AND NOT regexp_full_match(regexp_replace(sale_quantity, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'not_a_number'
          WHEN sale_quantity IS NOT NULL AND sale_quantity <> '' AND NOT coalesce((TRY_CAST(regexp_replace(sale_quantity, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(38,18)) = floor(TRY_CAST(regexp_replace(sale_quantity, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(38,18))) AND TRY_CAST(TRY_CAST(regexp_replace(sale_quantity, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(38,18)) AS INTEGER) IS NOT NULL), false) THEN 'out_of_range' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'sale_total_price' AS column_name,
     CASE WHEN sale_total_price IS NOT NULL AND sale_total_price <> '' AND NOT regexp_full_match(regexp_replace(sale_total_price, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'not_a_number'
          WHEN sale_total_price IS NOT NULL AND sale_total_price <> '' AND NOT coalesce(TRY_CAST(regexp_replace(sale_total_price, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(12,2)) IS NOT NULL, false) THEN 'out_of_range' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'store_name' AS column_name,
     CASE WHEN length(store_name) > 255 THEN 'too_long' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'store_location' AS column_name,
     CASE WHEN length(store_location) > 255 THEN 'too_long' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'store_city' AS column_name,
     CASE WHEN length(store_city) > 100 THEN 'too_long' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'store_state' AS column_name,
     CASE WHEN length(store_state) > 100 THEN 'too_long' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'store_country' AS column_name,
     CASE WHEN length(store_country) > 100 THEN 'too_long' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'store_phone' AS column_name,
     CASE WHEN length(store_phone) > 50 THEN 'too_long' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'store_email' AS column_name,
     CASE WHEN length(store_email) > 255 THEN 'too_long' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'pet_category' AS column_name,
     CASE WHEN length(pet_category) > 100 THEN 'too_long' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'product_weight' AS column_name,
     CASE WHEN product_weight IS NOT NULL AND product_weight <> '' AND NOT regexp_full_match(regexp_replace(product_weight, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'not_a_number'
          WHEN product_weight IS NOT NULL AND product_weight <> '' AND NOT coalesce(TRY_CAST(regexp_replace(product_weight, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(10,2)) IS NOT NULL, false) THEN 'out_of_range' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'product_color' AS column_name,
     CASE WHEN length(product_color) > 100 THEN 'too_long' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'product_size' AS column_name,
     CASE WHEN length(product_size) > 50 THEN 'too_long' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'product_brand' AS column_name,
     CASE WHEN length(product_brand) > 100 THEN 'too_long' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'product_material' AS column_name,
     CASE WHEN length(product_material) > 100 THEN 'too_long' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'product_rating' AS column_name,
     CASE WHEN product_rating IS NOT NULL AND product_rating <> '' AND NOT regexp_full_match(regexp_replace(product_rating, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'not_a_number'
          WHEN product_rating IS NOT NULL AND product_rating <> '' AND NOT coalesce(TRY_CAST(regexp_replace(product_rating, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(4,2)) IS NOT NULL, false) THEN 'out_of_range' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'product_reviews' AS column_name,
     CASE WHEN product_reviews IS NOT NULL AND product_reviews <> '' AND NOT regexp_full_match(regexp_replace(product_reviews, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'not_a_number'
          WHEN product_reviews IS NOT NULL AND product_reviews <> '' AND NOT coalesce((TRY_CAST(regexp_replace(product_reviews, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(38,18)) = floor(TRY_CAST(regexp_replace(product_reviews, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(38,18))) AND TRY_CAST(TRY_CAST(regexp_replace(product_reviews, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(38,18)) AS INTEGER) IS NOT NULL), false) THEN 'out_of_range' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'product_release_date' AS column_name,
     CASE WHEN product_release_date IS NOT NULL AND product_release_date <> '' AND NOT coalesce(regexp_full_match(product_release_date, '\d{1,2}/\d{1,2}/\d{4}') AND TRY_STRPTIME(product_release_date, '%m/%d/%Y') IS NOT NULL, false) THEN 'bad_date' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'product_expiry_date' AS column_name,
     CASE WHEN product_expiry_date IS NOT NULL AND product_expiry_date <> '' AND NOT coalesce(regexp_full_match(product_expiry_date, '\d{1,2}/\d{1,2}/\d{4}') AND TRY_STRPTIME(product_expiry_date, '%m/%d/%Y') IS NOT NULL, false) THEN 'bad_date' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'supplier_name' AS column_name,
     CASE WHEN length(supplier_name) > 255 THEN 'too_long' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'supplier_contact' AS column_name,
     CASE WHEN length(supplier_contact) > 255 THEN 'too_long' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'supplier_email' AS column_name,
     CASE WHEN length(supplier_email) > 255 THEN 'too_long' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'supplier_phone' AS column_name,
     CASE WHEN length(supplier_phone) > 50 THEN 'too_long' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'supplier_address' AS column_name,
     CASE WHEN length(supplier_address) > 500 THEN 'too_long' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'supplier_city' AS column_name,
     CASE WHEN length(supplier_city) > 100 THEN 'too_long' END AS rule
  FROM sales_feed
  UNION ALL
  SELECT load_file, load_line, 'supplier_country' AS column_name,
     CASE WHEN length(supplier_country) > 100 THEN 'too_long' END AS rule
  FROM sales_feed
) WHERE rule IS NOT NULL
