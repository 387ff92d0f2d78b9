SELECT * FROM d_author
