select customer_id,
    count(distinct sls_ord_num) as orders,
    coalesce(sum(sls_quantity), 0)::bigint as units,
    coalesce(sum(sls_sales), 0)::bigint as revenue,
    min(sls_order_dt) as first_order_date,
    max(sls_order_dt) as last_order_date,
    (date '2025-01-01' - max(sls_order_dt))::int as days_since_last_order
from gold_dim_customers left join silver_sales on sls_cust_id = customer_id
group by customer_id
