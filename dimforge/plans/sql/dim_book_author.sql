SELECT * FROM d_book_author
