-- The star schema as a full load of the merged raw tables would build it.
with merged_sales as (
    select * from crm_sales_details anti join crm_sales_late using (sls_ord_num)
    union all
    select * from crm_sales_late where sls_ord_num is not null
), merged_products as (
    select * from crm_prd_info anti join crm_prd_late using (prd_id)
    union all
    select * from crm_prd_late where prd_id is not null
)
select * from (
    with crm_cust_info as (select * from crm_cust_next),
        crm_prd_info as (select * from merged_products),
        crm_sales_details as (select * from merged_sales)
    select facts.*, coalesce(country, 'n/a') as country, coalesce(gender, 'n/a') as gender,
        coalesce(category, 'n/a') as category, cost
    from {gold_fact_sales} facts
    left join {gold_dim_customers} buyers on facts.customer_id = buyers.customer_id
    left join {gold_dim_products} goods on facts.product_key = goods.product_key
)
