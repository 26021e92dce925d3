select 'cid' as column_name, cid as raw_value, translate(cid, '-', '') as clean_value,
    count(*) as row_count
from erp_loc_a101
where contains(cid, '-')
group by all
