-- The fact table as a full load of the merged raw lines would build it.
with merged as (
    select * from crm_sales_details anti join crm_sales_late using (sls_ord_num)
    union all
    select * from crm_sales_late where sls_ord_num is not null
)
select * from (with crm_sales_details as (select * from merged) select * from {gold_fact_sales})
