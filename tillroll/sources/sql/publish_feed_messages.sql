-- One message per staged row in arrival order (file number, file, line): a JSON object of
-- the 50 staging fields with string values, NULL sent as ''.
SELECT load_file, load_line, CAST(json_object(
    'id', coalesce(id, ''),
    'customer_first_name', coalesce(customer_first_name, ''),
    'customer_last_name', coalesce(customer_last_name, ''),
    'customer_age', coalesce(customer_age, ''),
    'customer_email', coalesce(customer_email, ''),
    'customer_country', coalesce(customer_country, ''),
    'customer_postal_code', coalesce(customer_postal_code, ''),
    'customer_pet_type', coalesce(customer_pet_type, ''),
    'customer_pet_name', coalesce(customer_pet_name, ''),
    'customer_pet_breed', coalesce(customer_pet_breed, ''),
    'seller_first_name', coalesce(seller_first_name, ''),
    'seller_last_name', coalesce(seller_last_name, ''),
    'seller_email', coalesce(seller_email, ''),
    'seller_country', coalesce(seller_country, ''),
    'seller_postal_code', coalesce(seller_postal_code, ''),
    'product_name', coalesce(product_name, ''),
    'product_category', coalesce(product_category, ''),
    'product_price', coalesce(product_price, ''),
    'product_quantity', coalesce(product_quantity, ''),
    'sale_date', coalesce(sale_date, ''),
    'sale_customer_id', coalesce(sale_customer_id, ''),
    'sale_seller_id', coalesce(sale_seller_id, ''),
    'sale_product_id', coalesce(sale_product_id, ''),
    'sale_quantity', coalesce(sale_quantity, ''),
    'sale_total_price', coalesce(sale_total_price, ''),
    'store_name', coalesce(store_name, ''),
    'store_location', coalesce(store_location, ''),
    'store_city', coalesce(store_city, ''),
    'store_state', coalesce(store_state, ''),
    'store_country', coalesce(store_country, ''),
    'store_phone', coalesce(store_phone, ''),
    'store_email', coalesce(store_email, ''),
    'pet_category', coalesce(pet_category, ''),
    'product_weight', coalesce(product_weight, ''),
    'product_color', coalesce(product_color, ''),
    'product_size', coalesce(product_size, ''),
    'product_brand', coalesce(product_brand, ''),
    'product_material', coalesce(product_material, ''),
    'product_description', coalesce(product_description, ''),
    'product_rating', coalesce(product_rating, ''),
    'product_reviews', coalesce(product_reviews, ''),
    'product_release_date', coalesce(product_release_date, ''),
    'product_expiry_date', coalesce(product_expiry_date, ''),
    'supplier_name', coalesce(supplier_name, ''),
    'supplier_contact', coalesce(supplier_contact, ''),
    'supplier_email', coalesce(supplier_email, ''),
    'supplier_phone', coalesce(supplier_phone, ''),
    'supplier_address', coalesce(supplier_address, ''),
    'supplier_city', coalesce(supplier_city, ''),
    'supplier_country', coalesce(supplier_country, '')
) AS VARCHAR) AS body
FROM sales_feed
ORDER BY COALESCE(TRY_CAST(regexp_extract(load_file, '\((\d+)\)\.csv$', 1) AS INTEGER), 0),
         load_file, load_line
