select distinct sls_sales, sls_quantity, sls_price
from flagged_sales
where bad_measures
order by all nulls first
