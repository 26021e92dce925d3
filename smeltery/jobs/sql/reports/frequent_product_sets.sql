with recursive whole as (
    select count(distinct basket) as n from basket_items
), occurrences(basket, product_keys, baskets) as (
    select basket, [item], count(*) over (partition by item) from basket_items
    union all
    select basket, list_append(product_keys, item), count(*) over (partition by product_keys, item)
    from occurrences join basket_items using (basket)
    where item > product_keys[-1] and baskets >= (select greatest(10, n / 5000) from whole)
)
select distinct product_keys, len(product_keys)::int as set_size, baskets,
    baskets / (select n from whole) as support
from occurrences
where len(product_keys) > 1 and baskets >= (select greatest(10, n / 5000) from whole)
