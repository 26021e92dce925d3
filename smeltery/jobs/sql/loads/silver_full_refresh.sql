select *, timestamp '2025-01-03' as dwh_create_date from next_customers
