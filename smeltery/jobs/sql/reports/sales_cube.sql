select grouping(order_year, country, category)::int as total_level, order_year, country, category,
    count(*) as line_count,
    count(distinct order_number) as orders,
    count(distinct customer_id) as buyers,
    coalesce(sum(quantity), 0)::bigint as units,
    coalesce(sum(sales_amount), 0)::bigint as revenue,
    revenue / nullif(orders, 0) as revenue_per_order
from (select *, year(order_date)::int as order_year from described_facts)
group by cube (order_year, country, category)
having line_count > 0
