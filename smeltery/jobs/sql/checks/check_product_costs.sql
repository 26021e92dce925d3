select prd_cost from silver_products where (prd_cost >= 0) is not true
