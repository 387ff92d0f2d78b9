SELECT 'book' AS table_name, 'publisher_id' AS column_name, publisher_id::BIGINT AS missing_value, count(*)::BIGINT AS rows FROM book WHERE publisher_id IS NOT NULL AND publisher_id NOT IN (SELECT publisher_id FROM publisher WHERE publisher_id IS NOT NULL) GROUP BY publisher_id
UNION ALL
SELECT 'book' AS table_name, 'language_id' AS column_name, language_id::BIGINT AS missing_value, count(*)::BIGINT AS rows FROM book WHERE language_id IS NOT NULL AND language_id NOT IN (SELECT language_id FROM book_language WHERE language_id IS NOT NULL) GROUP BY language_id
UNION ALL
SELECT 'book_author' AS table_name, 'book_id' AS column_name, book_id::BIGINT AS missing_value, count(*)::BIGINT AS rows FROM book_author WHERE book_id IS NOT NULL AND book_id NOT IN (SELECT book_id FROM book WHERE book_id IS NOT NULL) GROUP BY book_id
UNION ALL
SELECT 'book_author' AS table_name, 'author_id' AS column_name, author_id::BIGINT AS missing_value, count(*)::BIGINT AS rows FROM book_author WHERE author_id IS NOT NULL AND author_id NOT IN (SELECT author_id FROM author WHERE author_id IS NOT NULL) GROUP BY author_id
UNION ALL
SELECT 'customer_address' AS table_name, 'customer_id' AS column_name, customer_id::BIGINT AS missing_value, count(*)::BIGINT AS rows FROM customer_address WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM store_customer WHERE customer_id IS NOT NULL) GROUP BY customer_id
UNION ALL
SELECT 'customer_address' AS table_name, 'address_id' AS column_name, address_id::BIGINT AS missing_value, count(*)::BIGINT AS rows FROM customer_address WHERE address_id IS NOT NULL AND address_id NOT IN (SELECT address_id FROM address WHERE address_id IS NOT NULL) GROUP BY address_id
UNION ALL
SELECT 'address' AS table_name, 'country_id' AS column_name, country_id::BIGINT AS missing_value, count(*)::BIGINT AS rows FROM address WHERE country_id IS NOT NULL AND country_id NOT IN (SELECT n_nationkey FROM nation WHERE n_nationkey IS NOT NULL) GROUP BY country_id
UNION ALL
SELECT 'cust_order' AS table_name, 'customer_id' AS column_name, customer_id::BIGINT AS missing_value, count(*)::BIGINT AS rows FROM cust_order WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM store_customer WHERE customer_id IS NOT NULL) GROUP BY customer_id
UNION ALL
SELECT 'cust_order' AS table_name, 'shipping_method_id' AS column_name, shipping_method_id::BIGINT AS missing_value, count(*)::BIGINT AS rows FROM cust_order WHERE shipping_method_id IS NOT NULL AND shipping_method_id NOT IN (SELECT method_id FROM shipping_method WHERE method_id IS NOT NULL) GROUP BY shipping_method_id
UNION ALL
SELECT 'cust_order' AS table_name, 'dest_address_id' AS column_name, dest_address_id::BIGINT AS missing_value, count(*)::BIGINT AS rows FROM cust_order WHERE dest_address_id IS NOT NULL AND dest_address_id NOT IN (SELECT address_id FROM address WHERE address_id IS NOT NULL) GROUP BY dest_address_id
UNION ALL
SELECT 'order_line' AS table_name, 'order_id' AS column_name, order_id::BIGINT AS missing_value, count(*)::BIGINT AS rows FROM order_line WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM cust_order WHERE order_id IS NOT NULL) GROUP BY order_id
UNION ALL
SELECT 'order_line' AS table_name, 'book_id' AS column_name, book_id::BIGINT AS missing_value, count(*)::BIGINT AS rows FROM order_line WHERE book_id IS NOT NULL AND book_id NOT IN (SELECT book_id FROM book WHERE book_id IS NOT NULL) GROUP BY book_id
UNION ALL
SELECT 'order_history' AS table_name, 'order_id' AS column_name, order_id::BIGINT AS missing_value, count(*)::BIGINT AS rows FROM order_history WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM cust_order WHERE order_id IS NOT NULL) GROUP BY order_id
