with months as (
    select date_trunc('month', sls_order_dt)::date as order_month,
        count(distinct sls_ord_num) as orders,
        coalesce(sum(sls_quantity), 0)::bigint as units,
        coalesce(sum(sls_sales), 0)::bigint as revenue
    from silver_sales
    where sls_order_dt is not null
    group by all
)
select *,
    (sum(revenue) over (order by order_month))::bigint as running_revenue,
    revenue - lag(revenue) over (order by order_month) as revenue_change
from months
