SELECT * FROM d_customer
