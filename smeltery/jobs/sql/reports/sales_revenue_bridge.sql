with yearly as (
    select sls_prd_key as product, year(sls_order_dt) as number,
        coalesce(sum(sls_quantity), 0) as units, coalesce(sum(sls_sales), 0) as amount
    from silver_sales where sls_order_dt is not null group by all
), paired as (
    select coalesce(now.product, prior.product) as product,
        coalesce(now.number, prior.number + 1) as number,
        prior.amount as earlier, now.amount as later,
        if(now.units > 0 and prior.units > 0, now.units * prior.amount // prior.units, null) as base
    from yearly now full join yearly prior
        on now.product is not distinct from prior.product and now.number = prior.number + 1
)
select coalesce(category, 'n/a') as category, number::int as order_year,
    coalesce(sum(earlier), 0)::bigint as prior_revenue,
    coalesce(sum(later) filter (earlier is null), 0)::bigint as gained_revenue,
    coalesce(sum(earlier) filter (later is null), 0)::bigint as lost_revenue,
    coalesce(sum(base - earlier), 0)::bigint as volume_effect,
    coalesce(sum(later - base), 0)::bigint as price_effect,
    coalesce(sum(later - earlier) filter (base is null), 0)::bigint as other_effect,
    coalesce(sum(later), 0)::bigint as revenue
from paired left join gold_dim_products on product_key = product
where number in (select number from yearly) and number - 1 in (select number from yearly)
group by 1, 2
