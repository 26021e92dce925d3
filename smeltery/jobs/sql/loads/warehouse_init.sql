-- The columns of the bronze tables and of the results of cleaning them.
with described as (
    select 'crm_cust_info' as table_name, row_number() over () as position, *
    from (describe select * from silver_customers)
    union all select 'crm_prd_info', row_number() over (), *
    from (describe select * from silver_products)
    union all select 'crm_sales_details', row_number() over (), *
    from (describe select * from silver_sales)
    union all select 'erp_cust_az12', row_number() over (), *
    from (describe select * from silver_demographics)
    union all select 'erp_loc_a101', row_number() over (), *
    from (describe select * from silver_locations)
    union all select 'erp_px_cat_g1v2', row_number() over (), *
    from (describe select * from silver_categories)
)
select 'bronze' as layer, table_name, generate_subscripts(names, 1)::int as column_position,
    unnest(names) as column_name, unnest(types) as data_type, 0::bigint as row_count
from extract_columns
union all
select 'silver', table_name, position::int, column_name,
    coalesce(map {'VARCHAR': 'string', 'INTEGER': 'int', 'TIMESTAMP': 'timestamp_ntz'}[column_type],
        lower(column_type)),
    0
from described
