with known(table_name, cid) as (
    select 'erp_cust_az12', cid from silver_demographics
    union
    select 'erp_loc_a101', cid from silver_locations
)
select table_name, cst_key as customer_number, count(distinct cst_id) as customers,
    min(cid) as suggested_key, count(distinct cid) as candidates
from silver_customers join known
    on regexp_replace(upper(regexp_replace(cst_key, '[^\pL\pN]', '', 'g')), '^(NAS)+', '')
        = nullif(
            regexp_replace(upper(regexp_replace(cid, '[^\pL\pN]', '', 'g')), '^(NAS)+', ''), '')
group by table_name, cst_key
having not bool_or(cid = cst_key)
