select 1 as load_no, * from table_figures
union all
select 2, * from (with crm_cust_info as (select * from crm_cust_next) select * from {table_figures})
