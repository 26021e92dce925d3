with crm_sales_details as (select * from bronze_sales)
select * from {silver_sales}
