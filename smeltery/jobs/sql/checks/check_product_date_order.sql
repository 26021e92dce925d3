select * from silver_products where prd_start_dt > prd_end_dt
