select distinct * from crm_sales_details
