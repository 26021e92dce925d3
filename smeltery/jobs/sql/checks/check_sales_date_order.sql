select * from silver_sales where sls_order_dt > least(sls_ship_dt, sls_due_dt)
