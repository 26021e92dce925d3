with seen as (
    select cst_id, 1 as load_no from crm_cust_info union select cst_id, 2 from crm_cust_next
)
select cst_id as customer_id,
    row_number() over (order by min(load_no), cst_id) as customer_key,
    min(load_no) as first_load,
    max(load_no) = 2 as is_active
from seen
where cst_id is not null
group by cst_id
