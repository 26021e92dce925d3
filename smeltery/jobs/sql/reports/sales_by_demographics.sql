with aged as (
    select *, year(age(timestamp '2025-01-01', birth_date::timestamp)) as years
    from gold_dim_customers
)
select country, gender, marital_status,
    case
        when years is null then 'n/a' when years < 30 then 'under 30' when years < 45 then '30-44'
        when years < 60 then '45-59' else '60 and over'
    end as age_band,
    count(distinct customer_id) as customers,
    count(distinct sls_cust_id) as buyers,
    count(sls_cust_id) as line_count,
    coalesce(sum(sls_sales), 0)::bigint as revenue
from aged left join silver_sales on sls_cust_id = customer_id
group by all
