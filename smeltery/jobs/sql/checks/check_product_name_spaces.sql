select prd_nm from silver_products where regexp_matches(prd_nm, '^ | $')
