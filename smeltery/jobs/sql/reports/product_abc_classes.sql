with ranked as (
    select product_key, sum(sales_amount) as revenue,
        row_number() over best_first as position,
        sum(revenue) over best_first as earned,
        sum(revenue) over () as whole
    from gold_fact_sales
    where product_key is not null
    group by product_key
    having revenue > 0
    window best_first as (order by sum(sales_amount) desc, product_key)
)
select product_key, revenue::bigint as revenue, position, earned / whole as cumulative_share,
    case
        when (earned - revenue) * 100 < whole * 80 then 'A'
        when (earned - revenue) * 100 < whole * 95 then 'B'
        else 'C'
    end as abc_class
from ranked
