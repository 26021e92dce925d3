-- Cleaned product versions with their raw values.
select prd_id,
    replace(prd_key[:5], '-', '_') as cat_id,
    prd_key[7:] as prd_key,
    prd_nm,
    coalesce(prd_cost, 0) as prd_cost,
    coalesce(
        map {'M': 'Mountain', 'R': 'Road', 'S': 'Other Sales', 'T': 'Touring'}
            [upper(trim(prd_line, ' '))],
        'n/a') as prd_line,
    prd_start_dt::date as prd_start_dt,
    lead(raw.prd_start_dt::date) over versions - 1 as prd_end_dt,
    timestamp '2025-01-01' as dwh_create_date,
    raw
from crm_prd_info as raw
window versions as (
    partition by raw.prd_key
    order by raw.prd_start_dt nulls first, raw.prd_id, raw.prd_nm, raw.prd_cost, raw.prd_line,
        raw.prd_end_dt)
