SELECT 'dim_ship_method' AS table_name, 'method_name' AS column_name, method_id_bk::BIGINT AS business_key, length(method_name)::INTEGER AS length FROM d_ship WHERE length(method_name) > 100
UNION ALL
SELECT 'dim_address' AS table_name, 'street_number' AS column_name, address_bk::BIGINT AS business_key, length(street_number)::INTEGER AS length FROM d_address WHERE length(street_number) > 20
UNION ALL
SELECT 'dim_address' AS table_name, 'street_name' AS column_name, address_bk::BIGINT AS business_key, length(street_name)::INTEGER AS length FROM d_address WHERE length(street_name) > 150
UNION ALL
SELECT 'dim_address' AS table_name, 'city' AS column_name, address_bk::BIGINT AS business_key, length(city)::INTEGER AS length FROM d_address WHERE length(city) > 100
UNION ALL
SELECT 'dim_address' AS table_name, 'country_name' AS column_name, address_bk::BIGINT AS business_key, length(country_name)::INTEGER AS length FROM d_address WHERE length(country_name) > 100
UNION ALL
SELECT 'dim_cust_add' AS table_name, 'address_status' AS column_name, customer_id::BIGINT AS business_key, length(address_status)::INTEGER AS length FROM d_cust_add WHERE length(address_status) > 50
UNION ALL
SELECT 'dim_customer' AS table_name, 'first_name' AS column_name, customer_bk::BIGINT AS business_key, length(first_name)::INTEGER AS length FROM d_customer WHERE length(first_name) > 100
UNION ALL
SELECT 'dim_customer' AS table_name, 'last_name' AS column_name, customer_bk::BIGINT AS business_key, length(last_name)::INTEGER AS length FROM d_customer WHERE length(last_name) > 100
UNION ALL
SELECT 'dim_customer' AS table_name, 'email' AS column_name, customer_bk::BIGINT AS business_key, length(email)::INTEGER AS length FROM d_customer WHERE length(email) > 200
UNION ALL
SELECT 'dim_author' AS table_name, 'author_name' AS column_name, author_bk::BIGINT AS business_key, length(author_name)::INTEGER AS length FROM d_author WHERE length(author_name) > 200
UNION ALL
SELECT 'dim_book' AS table_name, 'title' AS column_name, book_id_bk::BIGINT AS business_key, length(title)::INTEGER AS length FROM d_book WHERE length(title) > 500
UNION ALL
SELECT 'dim_book' AS table_name, 'isbn13' AS column_name, book_id_bk::BIGINT AS business_key, length(isbn13)::INTEGER AS length FROM d_book WHERE length(isbn13) > 20
UNION ALL
SELECT 'dim_book' AS table_name, 'language_code' AS column_name, book_id_bk::BIGINT AS business_key, length(language_code)::INTEGER AS length FROM d_book WHERE length(language_code) > 8
UNION ALL
SELECT 'dim_book' AS table_name, 'language_name' AS column_name, book_id_bk::BIGINT AS business_key, length(language_name)::INTEGER AS length FROM d_book WHERE length(language_name) > 100
UNION ALL
SELECT 'dim_book' AS table_name, 'publisher_name' AS column_name, book_id_bk::BIGINT AS business_key, length(publisher_name)::INTEGER AS length FROM d_book WHERE length(publisher_name) > 200
