with recursive traits as (
    select customer_id, [trim(customer_number, ' ')] as trait
    from gold_dim_customers
    where trim(customer_number, ' ') <> ''
    union all
    select customer_id, [birth_date::text, lower(first_name), lower(last_name)]
    from gold_dim_customers
    where birth_date is not null and first_name <> '' and last_name <> ''
), spokes as (
    select customer_id, min(customer_id) over (partition by trait) as hub from traits
), links(one, other) as (
    select customer_id, hub from spokes union select hub, customer_id from spokes
), reached(customer_id, origin) as (
    select customer_id, customer_id
    from gold_dim_customers
    where customer_id not in (select one from links where other < one)
    union
    select other, origin from reached join links on one = customer_id where other > origin
)
select customer_id, min(origin) as master_id,
    count(*) over (partition by min(origin)) as cluster_size
from reached
group by customer_id
