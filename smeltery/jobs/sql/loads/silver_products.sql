select * exclude (raw) from dated_products
