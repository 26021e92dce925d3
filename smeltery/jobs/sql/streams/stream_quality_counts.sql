select date_trunc('month', sls_order_dt)::date as order_month,
    count(*) as line_count,
    count(*) filter (bad_due_date) as bad_due_date_lines,
    count(*) filter (bad_date_order) as bad_date_order_lines,
    count(*) filter (bad_measures) as bad_measures_lines,
    count(*) filter (bad_due_date or bad_date_order or bad_measures) as faulty_lines,
    faulty_lines / line_count as fault_rate
from flagged_sales
group by 1
