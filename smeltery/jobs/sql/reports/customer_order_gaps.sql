with gaps as (
    select sls_cust_id as customer_id,
        sls_order_dt - lag(sls_order_dt) over (partition by sls_cust_id order by sls_order_dt)
            as gap
    from silver_sales
    where sls_cust_id is not null and sls_order_dt is not null
    group by sls_cust_id, sls_order_dt
)
select customer_id, count(*) as order_days, median(gap::double) as median_gap_days,
    max(gap)::int as max_gap_days, 1 + count(*) filter (gap > 90) as buying_spells
from gaps
group by customer_id
having order_days >= 2
