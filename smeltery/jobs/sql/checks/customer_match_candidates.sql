-- The built-in edit distance counts bytes, so edits of code points are spelled out.
with people as (
    select customer_id, birth_date, lower(first_name) as given, lower(last_name) as family
    from gold_dim_customers
    where first_name <> '' and last_name <> ''
)
select a.customer_id as customer_id_a, b.customer_id as customer_id_b,
    (a.family <> b.family)::int as name_distance
from people as a join people as b using (birth_date, given)
where a.customer_id < b.customer_id and list_bool_or([
    left(a.family, i) = left(b.family, i) and (
        a.family[i + 2:] in (b.family[i + 2:], b.family[i + 1:])
        or a.family[i + 1:] = b.family[i + 2:])
    for i in generate_series(0, length(a.family))])
