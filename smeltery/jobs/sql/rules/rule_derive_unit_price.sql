select 'sls_price' as column_name, raw.sls_price::text as raw_value,
    sls_price::text as clean_value, count(*) as row_count
from flagged_sales
where raw_value is distinct from clean_value
group by all
