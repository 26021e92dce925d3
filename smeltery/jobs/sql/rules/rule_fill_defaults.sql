select 'prd_cost' as column_name, raw.prd_cost::text as raw_value, prd_cost::text as clean_value,
    count(*) as row_count
from dated_products
where raw_value is distinct from clean_value
group by all
