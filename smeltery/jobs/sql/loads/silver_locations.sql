select translate(cid, '-', '') as cid,
    coalesce(
        map {'US': 'United States', 'USA': 'United States', 'DE': 'Germany'}[upper(spelling)],
        nullif(spelling, ''),
        'n/a') as cntry,
    timestamp '2025-01-01' as dwh_create_date
from (select cid, trim(translate(cntry, e'\r', ''), ' ') as spelling from erp_loc_a101)
