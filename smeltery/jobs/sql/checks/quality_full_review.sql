with profiled(check_name, table_name, value) as (
    select 'profile_marital_status', 'crm_cust_info', cst_marital_status from silver_customers
    union all
    select 'profile_product_lines', 'crm_prd_info', prd_line from silver_products
    union all
    select 'profile_genders', 'erp_cust_az12', gen from silver_demographics
    union all
    select 'profile_countries', 'erp_loc_a101', cntry from silver_locations
    union all
    select 'profile_maintenance', 'erp_px_cat_g1v2', maintenance from silver_categories
)
select 'check' as kind, check_name, table_name, null::text as value, violations as row_count, passed
from quality_report
union all
select 'profile', check_name, table_name, value, count(*), null from profiled group by 2, 3, 4
