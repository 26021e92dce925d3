select 'customer' as dimension, sls_cust_id::text as key_value, count(*) as line_count
from crm_sales_details anti join gold_dim_customers on customer_id = sls_cust_id
group by sls_cust_id
union all
select 'product', sls_prd_key, count(*)
from crm_sales_details anti join gold_dim_products on product_key = sls_prd_key
group by sls_prd_key
