select
    try_cast(fields[1] as bigint) as prd_id,
    fields[2] as prd_key,
    fields[3] as prd_nm,
    try_cast(fields[4] as int) as prd_cost,
    fields[5] as prd_line,
    try_cast(fields[6] as timestamp) as prd_start_dt,
    try_cast(fields[7] as timestamp) as prd_end_dt
from judged_lines
where target_table = 'crm_prd_info' and reason is null
