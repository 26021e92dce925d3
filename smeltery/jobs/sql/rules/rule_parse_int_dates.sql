with cells as (
    select unnest(['sls_order_dt', 'sls_ship_dt', 'sls_due_dt']) as column_name,
        unnest([raw.sls_order_dt, raw.sls_ship_dt, raw.sls_due_dt])::text as raw_value,
        unnest([sls_order_dt, sls_ship_dt, sls_due_dt])::text as clean_value
    from flagged_sales
)
select *, count(*) as row_count from cells where raw_value is not null group by all
