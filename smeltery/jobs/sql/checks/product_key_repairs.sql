with missed as (
    select sls_prd_key, count(*) as line_count, coalesce(sum(sls_sales), 0)::bigint as revenue
    from silver_sales anti join gold_dim_products on product_key = sls_prd_key
    group by sls_prd_key
)
select sls_prd_key as product_key, line_count, revenue,
    min(known.product_key) as suggested_key, count(*) as candidates
from missed join gold_dim_products as known
    on upper(regexp_replace(sls_prd_key, '[^\pL\pN]', '', 'g'))
        = nullif(upper(regexp_replace(known.product_key, '[^\pL\pN]', '', 'g')), '')
group by sls_prd_key, line_count, revenue
