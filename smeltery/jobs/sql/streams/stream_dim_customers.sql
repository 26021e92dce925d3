select * from gold_dim_customers
