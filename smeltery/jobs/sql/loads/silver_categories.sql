select *, timestamp '2025-01-01' as dwh_create_date from erp_px_cat_g1v2
