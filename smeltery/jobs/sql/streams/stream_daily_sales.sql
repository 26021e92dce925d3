select sls_order_dt as order_date, count(*) as line_count,
    coalesce(sum(sls_quantity), 0)::bigint as units, coalesce(sum(sls_sales), 0)::bigint as revenue
from silver_sales
group by all
