-- The raw spelling travels through the rules in place of the id, with its hyphens protected.
with spellings as (select hex(encode(cntry)) as cid, cntry from erp_loc_a101)
select 'cntry' as column_name, decode(unhex(cid)) as raw_value, cntry as clean_value,
    count(*) as row_count, decode(unhex(cid)) is distinct from cntry as changed
from (with erp_loc_a101 as (select * from spellings) select * from {silver_locations})
group by all
