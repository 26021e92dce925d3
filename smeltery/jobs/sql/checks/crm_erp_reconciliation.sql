with records(customer_number, origin, gender) as (
    select cst_key, 'crm', cst_gndr from silver_customers
    union all select cid, 'demographics', gen from silver_demographics
    union all select cid, 'location', 'n/a' from silver_locations
)
select customer_number,
    count(*) filter (origin = 'crm') as crm_rows,
    count(*) filter (origin = 'demographics') as demographics_rows,
    count(*) filter (origin = 'location') as location_rows,
    list_has_all(list(gender), ['Female', 'Male']) as gender_conflict
from records
where customer_number is not null
group by customer_number
having (crm_rows, demographics_rows, location_rows) <> (1, 1, 1) or gender_conflict
