with accepted as (select target_table as table_name, fields from judged_lines where reason is null)
select table_name, fields[1] as cid, try_cast(fields[2] as date) as bdate, fields[3] as gen
from accepted where table_name = 'erp_cust_az12'
union all by name
select table_name, fields[1] as cid, fields[2] as cntry
from accepted where table_name = 'erp_loc_a101'
union all by name
select table_name, fields[1] as id, fields[2] as cat, fields[3] as subcat, fields[4] as maintenance
from accepted where table_name = 'erp_px_cat_g1v2'
