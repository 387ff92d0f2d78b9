WITH rev AS (
  SELECT (f.fk_date // 10000)::INTEGER AS year, (f.fk_date // 100 % 100)::INTEGER AS month, b.book_id_bk AS book_id,
         sum(f.total_price)::DECIMAL(20,2) AS revenue
  FROM f_line f JOIN d_book b ON b.book_key_pk = f.fk_book GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY revenue DESC, book_id) AS rank FROM rev
)
SELECT year, month, rank::INTEGER AS rank, book_id, revenue FROM ranked WHERE rank <= 10
