select 'bdate' as column_name, bdate::text as raw_value, null::text as clean_value,
    count(*) as row_count
from erp_cust_az12
where bdate > date '2025-01-01'
group by all
