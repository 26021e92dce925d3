with yearly as (
    select country, year(order_date)::int as order_year, product_key, product_name,
        coalesce(sum(quantity), 0)::bigint as units,
        coalesce(sum(sales_amount), 0)::bigint as revenue
    from described_facts join gold_dim_products using (product_key)
    where order_date is not null
    group by all
)
select country, order_year,
    (row_number() over (partition by country, order_year order by revenue desc, product_key))::int
        as position,
    product_key, product_name, units, revenue
from yearly
qualify position <= 5
