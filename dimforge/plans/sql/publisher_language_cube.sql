SELECT grouping(b.publisher_id, b.language_id, (f.fk_date // 10000)::INTEGER)::INTEGER AS grouping_level,
       b.publisher_id, b.language_id, (f.fk_date // 10000)::INTEGER AS year,
       sum(f.qty)::BIGINT AS units, sum(f.total_price)::DECIMAL(20,2) AS revenue
FROM f_line f JOIN d_book b ON b.book_key_pk = f.fk_book
GROUP BY CUBE (b.publisher_id, b.language_id, (f.fk_date // 10000)::INTEGER)
