with counted(table_name, counts) as (
    select 'crm_cust_info', map {
        'null_id': count(*) - count(cst_id),
        'superseded': count(cst_id) - count(distinct cst_id)}
    from crm_cust_info
    union all
    select 'crm_cust_info', map {
        'marital_unknown': count(*) filter (cst_marital_status = 'n/a'),
        'gender_unknown': count(*) filter (cst_gndr = 'n/a')}
    from silver_customers
    union all
    select 'crm_prd_info', map {
        'cost_filled': count(*) - count(raw.prd_cost),
        'line_unknown': count(*) filter (prd_line = 'n/a'),
        'end_changed': count(*) filter (prd_end_dt is distinct from raw.prd_end_dt::date)}
    from dated_products
    union all
    select 'crm_sales_details', map {
        'date_nulled': count(*) filter (list_count([sls_order_dt, sls_ship_dt, sls_due_dt])
            < list_count([raw.sls_order_dt, raw.sls_ship_dt, raw.sls_due_dt])),
        'amount_changed': count(*) filter (sls_sales is distinct from raw.sls_sales),
        'price_changed': count(*) filter (sls_price is distinct from raw.sls_price)}
    from flagged_sales
    union all
    select 'erp_cust_az12', map {
        'prefix_removed': count(*) filter (cid ilike 'NAS%'),
        'future_birth_date': count(*) filter (bdate > date '2025-01-01')}
    from erp_cust_az12
    union all
    select 'erp_loc_a101', map {'country_unknown': count(*) filter (cntry = 'n/a')}
    from silver_locations
)
select table_name, unnest(map_keys(counts)) as rule, unnest(map_values(counts)) as row_count
from counted
