select distinct cntry from silver_locations order by all
