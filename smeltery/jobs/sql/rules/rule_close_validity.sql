select 'prd_end_dt' as column_name,
    regexp_replace(raw.prd_end_dt::text, ' 00:00:00$', '') as raw_value,
    prd_end_dt::text as clean_value, count(*) as row_count
from dated_products
where raw.prd_end_dt is distinct from prd_end_dt
group by all
