with cohorts as (
    select customer_id, min(order_month) as cohort_month,
        count(*) over (partition by min(order_month)) as cohort_size
    from active_months
    group by customer_id
)
select cohort_month, datediff('month', cohort_month, order_month)::int as months_since,
    count(*) as active_customers, cohort_size, count(*) / cohort_size as retention,
    sum(revenue)::bigint as revenue
from active_months join cohorts using (customer_id)
group by cohort_month, months_since, cohort_size
