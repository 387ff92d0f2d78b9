WITH basket AS (
  SELECT DISTINCT f.order_id_bk, b.book_id_bk AS book_id FROM f_line f JOIN d_book b ON b.book_key_pk = f.fk_book
), support AS (
  SELECT book_id, count(*) AS n FROM basket GROUP BY 1
), pairs AS (
  SELECT a.book_id AS book_a, b.book_id AS book_b, count(*) AS orders
  FROM basket a JOIN basket b ON a.order_id_bk = b.order_id_bk AND a.book_id < b.book_id
  GROUP BY 1, 2 HAVING count(*) >= 3
)
SELECT p.book_a, p.book_b, p.orders::BIGINT AS orders, (p.orders / sa.n)::DOUBLE AS confidence_ab,
       (p.orders / sb.n)::DOUBLE AS confidence_ba
FROM pairs p JOIN support sa ON sa.book_id = p.book_a JOIN support sb ON sb.book_id = p.book_b
