-- The distinct products of each order.
select distinct sls_ord_num as basket, sls_prd_key as item
from crm_sales_details
where sls_ord_num is not null and sls_prd_key is not null
