with merged as (
    select * from crm_prd_info anti join crm_prd_late using (prd_id)
    union all
    select * from crm_prd_late where prd_id is not null
)
select * exclude (dwh_create_date)
from (with crm_prd_info as (select * from merged) select * from {silver_products})
