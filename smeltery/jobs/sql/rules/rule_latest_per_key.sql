select *
from crm_cust_info
where cst_id is not null
qualify 1 < row_number() over (
    partition by cst_id
    order by cst_create_date desc nulls last, cst_key, cst_firstname, cst_lastname,
        cst_marital_status, cst_gndr)
