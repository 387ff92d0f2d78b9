WITH rev AS (
  SELECT b.book_id_bk AS book_id, (f.fk_date // 10000)::INTEGER AS year, (f.fk_date // 100 % 100)::INTEGER AS month,
         sum(f.total_price)::DECIMAL(20,2) AS revenue
  FROM f_line f JOIN d_book b ON b.book_key_pk = f.fk_book GROUP BY 1, 2, 3
)
SELECT book_id, year, month, revenue,
       sum(revenue) OVER (PARTITION BY book_id ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(20,2) AS cumulative_revenue
FROM rev
