WITH rev AS (
  SELECT fk_book, sum(total_price) AS book_revenue FROM f_line GROUP BY 1
), j AS (
  SELECT r.fk_book, r.book_revenue, ba.author_bk, ba.author_key_fk, ba.weighting_factor,
         (r.book_revenue * 100)::BIGINT AS cents,
         count(*) OVER (PARTITION BY r.fk_book) AS k,
         row_number() OVER (PARTITION BY r.fk_book ORDER BY ba.author_bk) AS rk
  FROM rev r JOIN d_book_author ba ON ba.book_key_fk = r.fk_book
), s AS (
  SELECT *, (cents // k) + CASE WHEN rk <= cents - (cents // k) * k THEN 1 ELSE 0 END AS share_cents FROM j
)
SELECT a.author_bk AS author_id, a.author_name,
       sum(s.book_revenue * s.weighting_factor)::DECIMAL(24,4) AS weighted_revenue,
       (sum(s.share_cents) / 100.0)::DECIMAL(20,2) AS exact_split
FROM s JOIN d_author a ON a.author_pk = s.author_key_fk
GROUP BY 1, 2
