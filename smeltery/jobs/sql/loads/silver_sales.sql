select * exclude (bad_due_date, bad_date_order, bad_measures, raw) from flagged_sales
