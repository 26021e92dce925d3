select distinct on (cst_id)
    cst_id, cst_key,
    trim(cst_firstname, ' ') as cst_firstname,
    trim(cst_lastname, ' ') as cst_lastname,
    coalesce(map {'M': 'Married', 'S': 'Single'}[upper(trim(cst_marital_status, ' '))], 'n/a')
        as cst_marital_status,
    coalesce(map {'F': 'Female', 'M': 'Male'}[upper(trim(cst_gndr, ' '))], 'n/a') as cst_gndr,
    cst_create_date,
    timestamp '2025-01-01' as dwh_create_date
from crm_cust_info as raw
where cst_id is not null
order by cst_id, raw.cst_create_date desc nulls last, raw.cst_key, raw.cst_firstname,
    raw.cst_lastname, raw.cst_marital_status, raw.cst_gndr
