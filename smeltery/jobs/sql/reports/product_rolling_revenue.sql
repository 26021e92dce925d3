with days as (
    select sls_prd_key as product_key, sls_order_dt as order_date,
        coalesce(sum(sls_sales), 0)::bigint as revenue
    from silver_sales
    where sls_prd_key is not null and sls_order_dt is not null
    group by all
)
select *,
    (sum(revenue) over (by_day range interval 6 days preceding))::bigint as revenue_7d,
    (sum(revenue) over (by_day range interval 27 days preceding))::bigint as revenue_28d
from days
window by_day as (partition by product_key order by order_date)
