select sls_ord_num,
    count(*) as line_count,
    count(distinct sls_cust_id) as customers,
    count(distinct sls_order_dt) as order_dates,
    count(*) - count(distinct line) as repeated_lines
from silver_sales as line
where sls_ord_num is not null
group by sls_ord_num
having customers > 1 or order_dates > 1 or repeated_lines > 0
