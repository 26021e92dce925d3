with buyers as (
    select sls_cust_id as customer_id,
        (date '2025-01-01' - max(sls_order_dt))::int as recency_days,
        count(distinct sls_ord_num) as frequency,
        coalesce(sum(sls_sales), 0)::bigint as monetary
    from silver_sales
    where sls_cust_id is not null and sls_order_dt <= date '2025-01-01'
    group by sls_cust_id
)
select *,
    (1 + 5 * (rank() over (order by recency_days desc) - 1) // count(*) over ())::int as r_score,
    (1 + 5 * (rank() over (order by frequency) - 1) // count(*) over ())::int as f_score,
    (1 + 5 * (rank() over (order by monetary) - 1) // count(*) over ())::int as m_score
from buyers
