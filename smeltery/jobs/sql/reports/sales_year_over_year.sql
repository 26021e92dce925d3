with months as (
    select category, date_trunc('month', order_date)::date as order_month,
        coalesce(sum(sales_amount), 0)::bigint as revenue
    from described_facts
    where order_date is not null
    group by all
)
select this.*,
    (sum(this.revenue) over (
        partition by this.category, year(this.order_month) order by this.order_month
    ))::bigint as year_to_date_revenue,
    earlier.revenue as prior_year_revenue,
    if(earlier.revenue > 0, (this.revenue - earlier.revenue) / earlier.revenue, null) as growth
from months as this
left join months as earlier
    on earlier.category = this.category
    and earlier.order_month = this.order_month - interval 1 year
