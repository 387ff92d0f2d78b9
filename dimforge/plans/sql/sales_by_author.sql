SELECT a.author_bk AS author_id, a.author_name, (f.fk_date // 10000)::INTEGER AS year, (f.fk_date // 100 % 100)::INTEGER AS month,
       sum(f.qty)::BIGINT AS units, count(DISTINCT f.order_id_bk)::BIGINT AS orders, sum(f.total_price)::DECIMAL(20,2) AS revenue
FROM f_line f
JOIN d_book_author ba ON ba.book_key_fk = f.fk_book
JOIN d_author a ON a.author_pk = ba.author_key_fk
GROUP BY 1, 2, 3, 4
