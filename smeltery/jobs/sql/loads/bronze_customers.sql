select
    try_cast(fields[1] as bigint) as cst_id,
    fields[2] as cst_key,
    fields[3] as cst_firstname,
    fields[4] as cst_lastname,
    fields[5] as cst_marital_status,
    fields[6] as cst_gndr,
    try_cast(fields[7] as date) as cst_create_date
from judged_lines
where target_table = 'crm_cust_info' and reason is null
