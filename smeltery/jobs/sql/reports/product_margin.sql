with lines as (
    select *, prd_cost is not null and sls_sales is not null and sls_quantity is not null as costed
    from gold_sales_product_version
    where sls_prd_key is not null and sls_order_dt is not null
)
select sls_prd_key as product_key, year(sls_order_dt)::int as order_year,
    count(*) filter (costed) as costed_lines,
    count(*) filter (not costed) as uncosted_lines,
    coalesce(sum(sls_sales) filter (costed), 0)::bigint as revenue,
    coalesce(sum(sls_quantity::bigint * prd_cost) filter (costed), 0)::bigint as total_cost,
    revenue - total_cost as margin,
    if(revenue > 0, margin / revenue, null) as margin_rate
from lines
group by 1, 2
