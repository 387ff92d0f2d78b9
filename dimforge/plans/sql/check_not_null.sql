SELECT 'dim_ship_method' AS table_name, 'method_key_pk' AS column_name, count(*) FILTER (WHERE method_key_pk IS NULL)::BIGINT AS null_count FROM d_ship
UNION ALL
SELECT 'dim_ship_method' AS table_name, 'method_id_bk' AS column_name, count(*) FILTER (WHERE method_id_bk IS NULL)::BIGINT AS null_count FROM d_ship
UNION ALL
SELECT 'dim_ship_method' AS table_name, 'method_name' AS column_name, count(*) FILTER (WHERE method_name IS NULL)::BIGINT AS null_count FROM d_ship
UNION ALL
SELECT 'dim_ship_method' AS table_name, 'cost' AS column_name, count(*) FILTER (WHERE cost IS NULL)::BIGINT AS null_count FROM d_ship
UNION ALL
SELECT 'dim_address' AS table_name, 'address_pk' AS column_name, count(*) FILTER (WHERE address_pk IS NULL)::BIGINT AS null_count FROM d_address
UNION ALL
SELECT 'dim_address' AS table_name, 'address_bk' AS column_name, count(*) FILTER (WHERE address_bk IS NULL)::BIGINT AS null_count FROM d_address
UNION ALL
SELECT 'dim_address' AS table_name, 'street_number' AS column_name, count(*) FILTER (WHERE street_number IS NULL)::BIGINT AS null_count FROM d_address
UNION ALL
SELECT 'dim_address' AS table_name, 'street_name' AS column_name, count(*) FILTER (WHERE street_name IS NULL)::BIGINT AS null_count FROM d_address
UNION ALL
SELECT 'dim_address' AS table_name, 'city' AS column_name, count(*) FILTER (WHERE city IS NULL)::BIGINT AS null_count FROM d_address
UNION ALL
SELECT 'dim_address' AS table_name, 'country_id' AS column_name, count(*) FILTER (WHERE country_id IS NULL)::BIGINT AS null_count FROM d_address
UNION ALL
SELECT 'dim_address' AS table_name, 'country_name' AS column_name, count(*) FILTER (WHERE country_name IS NULL)::BIGINT AS null_count FROM d_address
UNION ALL
SELECT 'dim_cust_add' AS table_name, 'cust_add_pk' AS column_name, count(*) FILTER (WHERE cust_add_pk IS NULL)::BIGINT AS null_count FROM d_cust_add
UNION ALL
SELECT 'dim_cust_add' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS null_count FROM d_cust_add
UNION ALL
SELECT 'dim_cust_add' AS table_name, 'address_id' AS column_name, count(*) FILTER (WHERE address_id IS NULL)::BIGINT AS null_count FROM d_cust_add
UNION ALL
SELECT 'dim_cust_add' AS table_name, 'status_id_bk' AS column_name, count(*) FILTER (WHERE status_id_bk IS NULL)::BIGINT AS null_count FROM d_cust_add
UNION ALL
SELECT 'dim_cust_add' AS table_name, 'address_status' AS column_name, count(*) FILTER (WHERE address_status IS NULL)::BIGINT AS null_count FROM d_cust_add
UNION ALL
SELECT 'dim_customer' AS table_name, 'customer_pk' AS column_name, count(*) FILTER (WHERE customer_pk IS NULL)::BIGINT AS null_count FROM d_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'customer_bk' AS column_name, count(*) FILTER (WHERE customer_bk IS NULL)::BIGINT AS null_count FROM d_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'first_name' AS column_name, count(*) FILTER (WHERE first_name IS NULL)::BIGINT AS null_count FROM d_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'last_name' AS column_name, count(*) FILTER (WHERE last_name IS NULL)::BIGINT AS null_count FROM d_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'email' AS column_name, count(*) FILTER (WHERE email IS NULL)::BIGINT AS null_count FROM d_customer
UNION ALL
SELECT 'dim_author' AS table_name, 'author_pk' AS column_name, count(*) FILTER (WHERE author_pk IS NULL)::BIGINT AS null_count FROM d_author
UNION ALL
SELECT 'dim_author' AS table_name, 'author_bk' AS column_name, count(*) FILTER (WHERE author_bk IS NULL)::BIGINT AS null_count FROM d_author
UNION ALL
SELECT 'dim_author' AS table_name, 'author_name' AS column_name, count(*) FILTER (WHERE author_name IS NULL)::BIGINT AS null_count FROM d_author
UNION ALL
SELECT 'dim_book' AS table_name, 'book_key_pk' AS column_name, count(*) FILTER (WHERE book_key_pk IS NULL)::BIGINT AS null_count FROM d_book
UNION ALL
SELECT 'dim_book' AS table_name, 'book_id_bk' AS column_name, count(*) FILTER (WHERE book_id_bk IS NULL)::BIGINT AS null_count FROM d_book
UNION ALL
SELECT 'dim_book' AS table_name, 'title' AS column_name, count(*) FILTER (WHERE title IS NULL)::BIGINT AS null_count FROM d_book
UNION ALL
SELECT 'dim_book' AS table_name, 'language_id' AS column_name, count(*) FILTER (WHERE language_id IS NULL)::BIGINT AS null_count FROM d_book
UNION ALL
SELECT 'dim_book' AS table_name, 'language_code' AS column_name, count(*) FILTER (WHERE language_code IS NULL)::BIGINT AS null_count FROM d_book
UNION ALL
SELECT 'dim_book' AS table_name, 'language_name' AS column_name, count(*) FILTER (WHERE language_name IS NULL)::BIGINT AS null_count FROM d_book
UNION ALL
SELECT 'dim_book' AS table_name, 'publisher_id' AS column_name, count(*) FILTER (WHERE publisher_id IS NULL)::BIGINT AS null_count FROM d_book
UNION ALL
SELECT 'dim_book' AS table_name, 'publisher_name' AS column_name, count(*) FILTER (WHERE publisher_name IS NULL)::BIGINT AS null_count FROM d_book
UNION ALL
SELECT 'dim_book_author' AS table_name, 'book_author_pk' AS column_name, count(*) FILTER (WHERE book_author_pk IS NULL)::BIGINT AS null_count FROM d_book_author
UNION ALL
SELECT 'dim_book_author' AS table_name, 'book_key_fk' AS column_name, count(*) FILTER (WHERE book_key_fk IS NULL)::BIGINT AS null_count FROM d_book_author
UNION ALL
SELECT 'dim_book_author' AS table_name, 'author_key_fk' AS column_name, count(*) FILTER (WHERE author_key_fk IS NULL)::BIGINT AS null_count FROM d_book_author
UNION ALL
SELECT 'dim_book_author' AS table_name, 'book_bk' AS column_name, count(*) FILTER (WHERE book_bk IS NULL)::BIGINT AS null_count FROM d_book_author
UNION ALL
SELECT 'dim_book_author' AS table_name, 'author_bk' AS column_name, count(*) FILTER (WHERE author_bk IS NULL)::BIGINT AS null_count FROM d_book_author
UNION ALL
SELECT 'dim_book_author' AS table_name, 'weighting_factor' AS column_name, count(*) FILTER (WHERE weighting_factor IS NULL)::BIGINT AS null_count FROM d_book_author
UNION ALL
SELECT 'dim_book_author' AS table_name, 'dwh_insert_date' AS column_name, count(*) FILTER (WHERE dwh_insert_date IS NULL)::BIGINT AS null_count FROM d_book_author
