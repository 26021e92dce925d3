with person as (
    select distinct on (cid) * from silver_demographics order by cid, bdate desc nulls last, gen
), place as (
    select cid, min(cntry) as cntry from silver_locations where cntry <> 'n/a' group by cid
)
select cst_id as customer_id, cst_key as customer_number, cst_firstname as first_name,
    cst_lastname as last_name, cst_marital_status as marital_status,
    coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') as gender,
    bdate as birth_date, coalesce(cntry, 'n/a') as country, cst_create_date as create_date
from silver_customers
left join person on person.cid = cst_key
left join place on place.cid = cst_key
