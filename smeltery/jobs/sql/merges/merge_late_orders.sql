select * from silver_sales anti join crm_sales_late using (sls_ord_num)
union all
select * replace (timestamp '2025-01-02' as dwh_create_date)
from (with crm_sales_details as (select * from crm_sales_late) select * from {silver_sales})
where sls_ord_num is not null
