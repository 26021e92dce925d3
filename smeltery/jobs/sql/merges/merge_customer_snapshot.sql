select *,
    if(cst_id in (select cst_id from customer_snapshot_diff),
        timestamp '2025-01-02', timestamp '2025-01-01') as dwh_create_date
from next_customers
