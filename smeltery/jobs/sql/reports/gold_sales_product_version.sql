with valid as (
    select distinct on (sls_prd_key, sls_order_dt) *
    from (select distinct sls_prd_key, sls_order_dt from silver_sales)
    join silver_products
        on prd_key = sls_prd_key
        and sls_order_dt between prd_start_dt and coalesce(prd_end_dt, date 'infinity')
    order by sls_prd_key, sls_order_dt, prd_start_dt desc, prd_id, cat_id, prd_cost
)
select sls_ord_num, sls_prd_key, sls_order_dt, sls_sales, sls_quantity,
    prd_id, cat_id, prd_cost, prd_start_dt
from silver_sales left join valid using (sls_prd_key, sls_order_dt)
