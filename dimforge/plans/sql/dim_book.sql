SELECT * FROM d_book
