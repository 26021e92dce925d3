select regexp_replace(cid, '^NAS', '', 'i') as cid,
    if(bdate <= date '2025-01-01', bdate, null) as bdate,
    coalesce(
        map {'F': 'Female', 'FEMALE': 'Female', 'M': 'Male', 'MALE': 'Male'}
            [upper(trim(translate(gen, e'\r', ''), ' '))],
        'n/a') as gen,
    timestamp '2025-01-01' as dwh_create_date
from erp_cust_az12
