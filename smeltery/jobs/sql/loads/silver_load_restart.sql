select if(load_order < 3, 1, 2) as run_no, table_name, 'succeeded' as status, rows_written,
    false as has_error
from silver_load
union all
select 1, 'crm_sales_details', 'failed', null, true
