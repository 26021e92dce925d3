with entries as (
    select 1 as run_no, table_name, 'bronze' as layer, rows_written, rows_rejected from bronze_load
    union all
    select unnest([2, 3]), table_name, 'silver',
        if(table_name = 'crm_cust_info', (select count(distinct cst_id) from bronze_customers),
            rows_written),
        0
    from bronze_load
)
select run_no, coalesce(table_name, 'total') as table_name, layer, 'succeeded' as status,
    sum(rows_written)::bigint as rows_written, sum(rows_rejected)::bigint as rows_rejected
from entries
group by run_no, layer, rollup (entries.table_name)
