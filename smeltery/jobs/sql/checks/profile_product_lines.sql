select distinct prd_line from silver_products
