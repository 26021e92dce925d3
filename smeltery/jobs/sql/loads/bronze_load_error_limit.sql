with files as (
    select target_table as table_name, count(reason) as rejected,
        count(*) - count(reason) as accepted
    from judged_lines
    group by target_table, file_name
), earlier(table_name, old_rows) as (
    select 'crm_cust_info', count(*) from crm_cust_info
    union all select 'crm_prd_info', count(*) from crm_prd_info
    union all select 'crm_sales_details', count(*) from crm_sales_details
    union all select 'erp_cust_az12', count(*) from erp_cust_az12
    union all select 'erp_loc_a101', count(*) from erp_loc_a101
    union all select 'erp_px_cat_g1v2', count(*) from erp_px_cat_g1v2
), loads as (
    select table_name, load_order, old_rows,
        count(*) filter (rejected > 10) as bad_files,
        coalesce(sum(accepted), 0)::bigint as new_rows
    from extract_columns join earlier using (table_name) left join files using (table_name)
    group by all
), outcomes as (
    select *,
        case sign(load_order - min(load_order) filter (bad_files > 0) over ())
            when 0 then 'failed' when 1 then 'skipped' else 'succeeded'
        end as status
    from loads
)
select table_name, load_order, status,
    if(status = 'skipped', null, bad_files) as files_over_limit,
    if(status = 'succeeded', new_rows, old_rows) as rows_after
from outcomes
