-- Cleaned sales lines with their raw values and their three faults.
with repaired as (
    select raw,
        sls_ord_num, sls_prd_key, sls_cust_id,
        [if(day between 10000000 and 99999999, try_strptime(day::text, '%Y%m%d')::date, null)
         for day in [sls_order_dt, sls_ship_dt, sls_due_dt]] as days,
        case
            when sls_price > 0 and sls_quantity is not null then sls_quantity::bigint * sls_price
            when sls_quantity <> 0 or sls_sales > 0 then sls_sales
        end as amount,
        sls_quantity as quantity,
        if(sls_price > 0, sls_price, sls_sales::bigint // nullif(sls_quantity, 0)) as price
    from crm_sales_details as raw
)
select sls_ord_num, sls_prd_key, sls_cust_id,
    days[1] as sls_order_dt, days[2] as sls_ship_dt, days[3] as sls_due_dt,
    amount as sls_sales, quantity as sls_quantity, price as sls_price,
    timestamp '2025-01-01' as dwh_create_date,
    (raw.sls_due_dt not between 19000101 and 20500101) is true as bad_due_date,
    (days[1] > least(days[2], days[3])) is true as bad_date_order,
    (quantity > 0 and price > 0 and amount = quantity * price) is not true as bad_measures,
    raw
from repaired
