select 'dim_customers' as table_name, count(*) as row_count,
    count(*) filter (country = 'n/a') as incomplete_rows, null::bigint as revenue
from gold_dim_customers
union all
select 'dim_products', count(*), count(*) filter (category = 'n/a'), null from gold_dim_products
union all
select 'fact_sales', count(*), count(*) filter (customer_id is null or product_key is null),
    coalesce(sum(sales_amount), 0)::bigint
from gold_fact_sales
