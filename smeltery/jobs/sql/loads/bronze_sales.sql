select
    fields[1] as sls_ord_num,
    fields[2] as sls_prd_key,
    try_cast(fields[3] as bigint) as sls_cust_id,
    try_cast(fields[4] as int) as sls_order_dt,
    try_cast(fields[5] as int) as sls_ship_dt,
    try_cast(fields[6] as int) as sls_due_dt,
    try_cast(fields[7] as int) as sls_sales,
    try_cast(fields[8] as int) as sls_quantity,
    try_cast(fields[9] as int) as sls_price
from judged_lines
where target_table = 'crm_sales_details' and reason is null
