select distinct raw.prd_key as full_key, cat_id, prd_key from dated_products
