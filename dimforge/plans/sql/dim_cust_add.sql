SELECT * FROM d_cust_add
