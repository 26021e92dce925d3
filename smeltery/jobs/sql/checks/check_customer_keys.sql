with ids as (
    select 'bronze' as layer, cst_id from crm_cust_info
    union all
    select 'silver', cst_id from silver_customers
)
select layer, cst_id, count(*) as row_count from ids group by all having count(cst_id) <> 1
