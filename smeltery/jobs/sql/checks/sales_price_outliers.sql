select sls_ord_num, sls_prd_key, sls_order_dt, sls_price,
    median(sls_price::double) over (partition by sls_prd_key) as median_price
from silver_sales
where sls_prd_key is not null and sls_price > 0
qualify sls_price > 3 * median_price or 3 * sls_price < median_price
