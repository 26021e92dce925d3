-- The columns of each extract, in file order, and the order in which extracts are loaded.
select * from (values
    ('crm_cust_info', 1,
     ['cst_id', 'cst_key', 'cst_firstname', 'cst_lastname', 'cst_marital_status', 'cst_gndr',
      'cst_create_date'],
     ['bigint', 'string', 'string', 'string', 'string', 'string', 'date']),
    ('crm_prd_info', 2,
     ['prd_id', 'prd_key', 'prd_nm', 'prd_cost', 'prd_line', 'prd_start_dt', 'prd_end_dt'],
     ['bigint', 'string', 'string', 'int', 'string', 'timestamp_ntz', 'timestamp_ntz']),
    ('crm_sales_details', 3,
     ['sls_ord_num', 'sls_prd_key', 'sls_cust_id', 'sls_order_dt', 'sls_ship_dt', 'sls_due_dt',
      'sls_sales', 'sls_quantity', 'sls_price'],
     ['string', 'string', 'bigint', 'int', 'int', 'int', 'int', 'int', 'int']),
    ('erp_cust_az12', 4, ['cid', 'bdate', 'gen'], ['string', 'date', 'string']),
    ('erp_loc_a101', 5, ['cid', 'cntry'], ['string', 'string']),
    ('erp_px_cat_g1v2', 6, ['id', 'cat', 'subcat', 'maintenance'],
     ['string', 'string', 'string', 'string'])
) as extracts(table_name, load_order, names, types)
