select * exclude (raw) from flagged_sales where bad_due_date or bad_date_order or bad_measures
