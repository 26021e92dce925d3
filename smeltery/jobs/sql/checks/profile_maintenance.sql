select distinct maintenance from silver_categories
