SELECT * FROM d_address
