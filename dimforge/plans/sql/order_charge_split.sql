WITH r AS (
  SELECT order_line_bk, order_id_bk, b.book_id_bk, price * qty AS goods, (ship_method_cost * 100)::BIGINT AS cents,
         count(*) OVER (PARTITION BY order_id_bk) AS n, row_number() OVER (PARTITION BY order_id_bk ORDER BY order_line_bk) AS place
  FROM f_line JOIN d_book b ON b.book_key_pk = fk_book
), s AS (
  SELECT *, (sign(cents) * (abs(cents) // n + CASE WHEN place <= abs(cents) % n THEN 1 ELSE 0 END))::DECIMAL(18,2) * 0.01 AS share FROM r
)
SELECT order_line_bk AS line_id, order_id_bk AS order_id, book_id_bk AS book_id, goods::DECIMAL(10,2) AS goods,
       share::DECIMAL(10,2) AS shipping_share, (goods + share)::DECIMAL(10,2) AS charged
FROM s
