with history as (
    select order_month, list(order_month) over (partition by customer_id) as months
    from active_months
), flags as (
    select order_month,
        order_month = list_min(months) as is_new,
        list_contains(months, (order_month - interval 1 month)::date) as stayed,
        list_contains(months, (order_month + interval 1 month)::date) as stays
    from history
)
select order_month,
    count(*) as active_customers,
    count(*) filter (is_new) as new_customers,
    count(*) filter (stayed) as retained_customers,
    count(*) filter (not is_new and not stayed) as returning_customers,
    count(*) filter (not stays) as lapsing_customers
from flags
group by order_month
