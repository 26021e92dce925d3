-- The months in which each customer ordered.
select sls_cust_id as customer_id, date_trunc('month', sls_order_dt)::date as order_month,
    coalesce(sum(sls_sales), 0) as revenue
from silver_sales
where sls_cust_id is not null and sls_order_dt is not null
group by all
