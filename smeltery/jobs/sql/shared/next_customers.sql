-- Silver customers as the next extract gives them.
with crm_cust_info as (select * from crm_cust_next)
select * exclude (dwh_create_date) from {silver_customers}
