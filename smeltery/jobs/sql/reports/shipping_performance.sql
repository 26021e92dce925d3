select country, date_trunc('month', order_date)::date as order_month,
    count(*) as shipped_lines,
    avg(ship_date - order_date) as mean_days,
    list_sort(list(ship_date - order_date))[(9 * count(*) + 9) // 10]::int as p90_days,
    count(*) filter (ship_date > due_date) as late_lines,
    late_lines / shipped_lines as late_share
from described_facts
where ship_date >= order_date
group by 1, 2
