select * from silver_customers
