select distinct cst_marital_status from silver_customers
