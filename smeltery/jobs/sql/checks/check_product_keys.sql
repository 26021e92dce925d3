select prd_id, count(*) as row_count from silver_products group by all having count(prd_id) <> 1
