select 'cid' as column_name, cid as raw_value, cid[4:] as clean_value, count(*) as row_count
from erp_cust_az12
where cid ilike 'NAS%'
group by all
