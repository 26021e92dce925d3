select column_name, raw_value, trim(raw_value, ' ') as clean_value, count(*) as row_count
from crm_cust_info unpivot (raw_value for column_name in (cst_firstname, cst_lastname))
where regexp_matches(raw_value, '^ | $')
group by all
