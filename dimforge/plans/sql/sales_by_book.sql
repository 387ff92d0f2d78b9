SELECT b.book_id_bk AS book_id, b.title, (f.fk_date // 10000)::INTEGER AS year, (f.fk_date // 100 % 100)::INTEGER AS month,
       sum(f.qty)::BIGINT AS units, count(DISTINCT f.order_id_bk)::BIGINT AS orders, sum(f.total_price)::DECIMAL(20,2) AS revenue
FROM f_line f JOIN d_book b ON b.book_key_pk = f.fk_book
GROUP BY 1, 2, 3, 4
