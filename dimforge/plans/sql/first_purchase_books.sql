WITH o AS (
  SELECT DISTINCT fk_customer, order_id_bk, fk_date, fk_time FROM f_line
), first_o AS (
  SELECT fk_customer, order_id_bk FROM (
    SELECT *, row_number() OVER (PARTITION BY fk_customer ORDER BY fk_date, fk_time, order_id_bk) AS rn FROM o
  ) WHERE rn = 1
)
SELECT b.book_id_bk AS book_id, count(DISTINCT f.fk_customer)::BIGINT AS first_buyers
FROM f_line f JOIN first_o fo ON fo.fk_customer = f.fk_customer AND fo.order_id_bk = f.order_id_bk
JOIN d_book b ON b.book_key_pk = f.fk_book
GROUP BY 1
