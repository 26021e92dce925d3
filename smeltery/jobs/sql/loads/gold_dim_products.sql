with open_version as (
    select distinct on (prd_key) *
    from silver_products
    where prd_key is not null and prd_end_dt is null
    order by prd_key, prd_start_dt desc nulls last, prd_id, cat_id, prd_nm, prd_cost, prd_line
), one_category as (
    select distinct on (id) * from silver_categories order by id, cat, subcat, maintenance
)
select prd_key as product_key, prd_id as product_id, prd_nm as product_name, cat_id as category_id,
    coalesce(cat, 'n/a') as category, coalesce(subcat, 'n/a') as subcategory,
    coalesce(maintenance, 'n/a') as maintenance,
    prd_cost as cost, prd_line as product_line, prd_start_dt as start_date
from open_version left join one_category on id = cat_id
