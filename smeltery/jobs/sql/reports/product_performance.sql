select product_key, product_name, category,
    coalesce(sum(quantity), 0)::bigint as units,
    coalesce(sum(sales_amount), 0)::bigint as revenue,
    count(distinct customer_id) as buyers,
    (dense_rank() over (partition by category order by revenue desc))::int as revenue_rank
from gold_dim_products left join gold_fact_sales using (product_key)
group by product_key, product_name, category
