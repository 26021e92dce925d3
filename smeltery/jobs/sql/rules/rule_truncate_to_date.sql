select 'prd_start_dt' as column_name, raw.prd_start_dt::text as raw_value,
    prd_start_dt::text as clean_value, count(*) as row_count
from dated_products
where raw.prd_start_dt <> prd_start_dt
group by all
