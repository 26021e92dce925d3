select * from crm_cust_info where cst_id is null
