with held as (select *, count(*) over (partition by item) as holders from basket_items)
select a.item as product_a, b.item as product_b, count(*) as baskets,
    count(*) / a.holders as confidence_a_to_b,
    count(*) / b.holders as confidence_b_to_a,
    count(*) * (select count(distinct basket) from basket_items) / a.holders / b.holders as lift
from held as a join held as b on a.basket = b.basket and a.item < b.item
group by a.item, b.item, a.holders, b.holders
having count(*) >= 5
