select 'prd_line' as column_name, raw.prd_line as raw_value, prd_line as clean_value,
    count(*) as row_count
from dated_products
where raw_value is distinct from clean_value
group by all
