-- The star schema built from the extracts' accepted lines in place of the snapshot's tables.
with crm_cust_info as (select * from bronze_customers),
crm_prd_info as (select * from bronze_products),
crm_sales_details as (select * from bronze_sales),
erp_cust_az12 as (select cid, bdate, gen from bronze_erp where table_name = 'erp_cust_az12'),
erp_loc_a101 as (select cid, cntry from bronze_erp where table_name = 'erp_loc_a101'),
erp_px_cat_g1v2 as (
    select id, cat, subcat, maintenance from bronze_erp where table_name = 'erp_px_cat_g1v2')
select date_trunc('month', order_date)::date as order_month, country, category,
    count(*) as line_count,
    count(distinct order_number) as orders,
    coalesce(sum(quantity), 0)::bigint as units,
    coalesce(sum(sales_amount), 0)::bigint as revenue
from {described_facts}
group by all
