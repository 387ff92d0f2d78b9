SELECT 'shipping_method' AS table_name, method_id::VARCHAR AS key_value, count(*)::BIGINT AS occurrences FROM shipping_method WHERE method_id IS NOT NULL GROUP BY method_id HAVING count(*) > 1
UNION ALL
SELECT 'book_language' AS table_name, language_id::VARCHAR AS key_value, count(*)::BIGINT AS occurrences FROM book_language WHERE language_id IS NOT NULL GROUP BY language_id HAVING count(*) > 1
UNION ALL
SELECT 'publisher' AS table_name, publisher_id::VARCHAR AS key_value, count(*)::BIGINT AS occurrences FROM publisher WHERE publisher_id IS NOT NULL GROUP BY publisher_id HAVING count(*) > 1
UNION ALL
SELECT 'author' AS table_name, author_id::VARCHAR AS key_value, count(*)::BIGINT AS occurrences FROM author WHERE author_id IS NOT NULL GROUP BY author_id HAVING count(*) > 1
UNION ALL
SELECT 'book' AS table_name, book_id::VARCHAR AS key_value, count(*)::BIGINT AS occurrences FROM book WHERE book_id IS NOT NULL GROUP BY book_id HAVING count(*) > 1
UNION ALL
SELECT 'book_author' AS table_name, book_id::VARCHAR || '|' || author_id::VARCHAR AS key_value, count(*)::BIGINT AS occurrences FROM book_author WHERE book_id IS NOT NULL AND author_id IS NOT NULL GROUP BY book_id, author_id HAVING count(*) > 1
UNION ALL
SELECT 'store_customer' AS table_name, customer_id::VARCHAR AS key_value, count(*)::BIGINT AS occurrences FROM store_customer WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'address' AS table_name, address_id::VARCHAR AS key_value, count(*)::BIGINT AS occurrences FROM address WHERE address_id IS NOT NULL GROUP BY address_id HAVING count(*) > 1
UNION ALL
SELECT 'customer_address' AS table_name, customer_id::VARCHAR || '|' || address_id::VARCHAR AS key_value, count(*)::BIGINT AS occurrences FROM customer_address WHERE customer_id IS NOT NULL AND address_id IS NOT NULL GROUP BY customer_id, address_id HAVING count(*) > 1
UNION ALL
SELECT 'cust_order' AS table_name, order_id::VARCHAR AS key_value, count(*)::BIGINT AS occurrences FROM cust_order WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'order_line' AS table_name, line_id::VARCHAR AS key_value, count(*)::BIGINT AS occurrences FROM order_line WHERE line_id IS NOT NULL GROUP BY line_id HAVING count(*) > 1
UNION ALL
SELECT 'order_history' AS table_name, history_id::VARCHAR AS key_value, count(*)::BIGINT AS occurrences FROM order_history WHERE history_id IS NOT NULL GROUP BY history_id HAVING count(*) > 1
