with lines as (
    select *, customer_id is not null and product_key is not null as is_matched
    from flagged_sales
    left join gold_dim_customers on customer_id = sls_cust_id
    left join gold_dim_products on product_key = sls_prd_key
)
select date_trunc('month', sls_order_dt)::date as order_month,
    count(*) as line_count,
    coalesce(sum(raw.sls_sales), 0)::bigint as bronze_amount,
    coalesce(sum(sls_sales), 0)::bigint as silver_amount,
    count(*) filter (sls_sales is distinct from raw.sls_sales) as repaired_lines,
    count(*) filter (is_matched) as matched_lines,
    coalesce(sum(sls_sales) filter (is_matched), 0)::bigint as matched_amount
from lines
group by all
