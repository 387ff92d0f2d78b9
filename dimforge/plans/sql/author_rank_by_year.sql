WITH w AS (
  SELECT ba.author_bk, (f.fk_date // 10000)::INTEGER AS year,
         sum(f.total_price * ba.weighting_factor)::DECIMAL(24,4) AS weighted_revenue
  FROM f_line f JOIN d_book_author ba ON ba.book_key_fk = f.fk_book GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY weighted_revenue DESC, author_bk) AS rank
  FROM w WHERE weighted_revenue > 0
)
SELECT year, rank::INTEGER AS rank, author_bk AS author_id, weighted_revenue FROM ranked WHERE rank <= 20
