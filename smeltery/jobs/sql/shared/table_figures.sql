-- The rows and null fields of every table in the three layers.
with contents(sql_name, records) as (
    select 'bronze.crm_cust_info', list([unpack(columns(*)::text)]) from crm_cust_info
    union all
    select 'bronze.crm_prd_info', list([unpack(columns(*)::text)]) from crm_prd_info
    union all
    select 'bronze.crm_sales_details', list([unpack(columns(*)::text)]) from crm_sales_details
    union all
    select 'bronze.erp_cust_az12', list([unpack(columns(*)::text)]) from erp_cust_az12
    union all
    select 'bronze.erp_loc_a101', list([unpack(columns(*)::text)]) from erp_loc_a101
    union all
    select 'bronze.erp_px_cat_g1v2', list([unpack(columns(*)::text)]) from erp_px_cat_g1v2
    union all
    select 'silver.crm_cust_info', list([unpack(columns(*)::text)]) from silver_customers
    union all
    select 'silver.crm_prd_info', list([unpack(columns(*)::text)]) from silver_products
    union all
    select 'silver.crm_sales_details', list([unpack(columns(*)::text)]) from silver_sales
    union all
    select 'silver.erp_cust_az12', list([unpack(columns(*)::text)]) from silver_demographics
    union all
    select 'silver.erp_loc_a101', list([unpack(columns(*)::text)]) from silver_locations
    union all
    select 'silver.erp_px_cat_g1v2', list([unpack(columns(*)::text)]) from silver_categories
    union all
    select 'gold.dim_customers', list([unpack(columns(*)::text)]) from gold_dim_customers
    union all
    select 'gold.dim_products', list([unpack(columns(*)::text)]) from gold_dim_products
    union all
    select 'gold.fact_sales', list([unpack(columns(*)::text)]) from gold_fact_sales
)
select sql_name, coalesce(len(records), 0) as row_count,
    coalesce(len(flatten(records)) - list_count(flatten(records)), 0) as null_fields
from contents
