with as_text(table_name, cells) as (
    select 'crm_cust_info', [unpack(columns(*)::text)] from crm_cust_info
    union all select 'crm_prd_info', [unpack(columns(*)::text)] from crm_prd_info
    union all select 'crm_sales_details', [unpack(columns(*)::text)] from crm_sales_details
    union all select 'erp_cust_az12', [unpack(columns(*)::text)] from erp_cust_az12
    union all select 'erp_loc_a101', [unpack(columns(*)::text)] from erp_loc_a101
    union all select 'erp_px_cat_g1v2', [unpack(columns(*)::text)] from erp_px_cat_g1v2
), listed as (
    select table_name, unnest(names) as column_name, unnest(types) = 'string' as is_text,
        generate_subscripts(names, 1) as position
    from extract_columns
), cell as (
    select *, cells[position] as value from listed left join as_text using (table_name)
)
select table_name, column_name,
    count(cells) as row_count,
    count(cells) - count(value) as null_count,
    count(distinct value) as distinct_count,
    if(is_text, count(*) filter (regexp_full_match(value, ' *')), null) as blank_count,
    if(is_text, count(*) filter (regexp_matches(value, '^ | $')), null) as padded_count,
    if(is_text, count(*) filter (contains(value, e'\r')), null) as cr_count,
    if(is_text, max(length(value)), null)::int as max_length
from cell
group by table_name, column_name, is_text
