with counted(check_name, table_name, violations) as (
    select 'check_customer_keys', 'crm_cust_info', count(*)
    from check_customer_keys where layer = 'silver'
    union all
    select 'check_customer_key_spaces', 'crm_cust_info', count(*) from check_customer_key_spaces
    union all
    select 'check_product_keys', 'crm_prd_info', count(*) from check_product_keys
    union all
    select 'check_product_name_spaces', 'crm_prd_info', count(*) from check_product_name_spaces
    union all
    select 'check_product_costs', 'crm_prd_info', count(*) from check_product_costs
    union all
    select 'check_product_date_order', 'crm_prd_info', count(*) from check_product_date_order
    union all
    select 'check_raw_due_dates', 'crm_sales_details', count(*) from check_raw_due_dates
    union all
    select 'check_sales_date_order', 'crm_sales_details', count(*) from check_sales_date_order
    union all
    select 'check_sales_measures', 'crm_sales_details', count(*) from check_sales_measures
    union all
    select 'check_birth_dates', 'erp_cust_az12', count(*) from check_birth_dates
    union all
    select 'check_category_spaces', 'erp_px_cat_g1v2', count(*) from check_category_spaces
)
select *, violations = 0 as passed from counted
