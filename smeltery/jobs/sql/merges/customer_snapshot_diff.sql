with compared as (
    select cst_id, old.cst_id is null as added, new.cst_id is null as removed,
        concat_ws(',',
            if(old.cst_key is distinct from new.cst_key, 'cst_key', null),
            if(old.cst_firstname is distinct from new.cst_firstname, 'cst_firstname', null),
            if(old.cst_lastname is distinct from new.cst_lastname, 'cst_lastname', null),
            if(old.cst_marital_status <> new.cst_marital_status, 'cst_marital_status', null),
            if(old.cst_gndr <> new.cst_gndr, 'cst_gndr', null),
            if(old.cst_create_date is distinct from new.cst_create_date, 'cst_create_date', null)
        ) as differing
    from silver_customers as old full join next_customers as new using (cst_id)
)
select cst_id,
    case when added then 'added' when removed then 'removed' else 'changed' end as change_type,
    if(added or removed, null, differing) as changed_columns
from compared
where added or removed or differing <> ''
