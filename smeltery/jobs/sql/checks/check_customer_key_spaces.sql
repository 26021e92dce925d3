select cst_key from silver_customers where regexp_matches(cst_key, '^ | $')
