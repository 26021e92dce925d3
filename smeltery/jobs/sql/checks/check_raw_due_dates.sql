select nullif(raw.sls_due_dt, 0) as sls_due_date from flagged_sales where bad_due_date
