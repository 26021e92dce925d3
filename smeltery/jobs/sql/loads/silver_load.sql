with nulls(table_name, null_fields) as (
    select 'crm_cust_info', 8 - list_count([unpack(columns(*)::text)]) from silver_customers
    union all
    select 'crm_prd_info', 9 - list_count([unpack(columns(*)::text)]) from silver_products
    union all
    select 'crm_sales_details', 10 - list_count([unpack(columns(*)::text)]) from silver_sales
    union all
    select 'erp_cust_az12', 4 - list_count([unpack(columns(*)::text)]) from silver_demographics
    union all
    select 'erp_loc_a101', 3 - list_count([unpack(columns(*)::text)]) from silver_locations
    union all
    select 'erp_px_cat_g1v2', 5 - list_count([unpack(columns(*)::text)]) from silver_categories
)
select table_name, load_order,
    if(load_order = 1, (select count(*) from crm_cust_info), count(null_fields)) as rows_read,
    count(null_fields) as rows_written,
    coalesce(sum(null_fields), 0)::bigint as null_fields
from extract_columns left join nulls using (table_name)
group by table_name, load_order
