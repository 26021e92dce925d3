-- Fact lines with their buyer's country and their product's category.
select sls_ord_num as order_number, product_key, customer_id, sls_order_dt as order_date,
    sls_ship_dt as ship_date, sls_due_dt as due_date, sls_sales as sales_amount,
    sls_quantity as quantity, sls_price as price,
    coalesce(country, 'n/a') as country, coalesce(category, 'n/a') as category
from silver_sales
left join gold_dim_customers on customer_id = sls_cust_id
left join gold_dim_products on product_key = sls_prd_key
