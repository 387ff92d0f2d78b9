WITH n AS (
  SELECT book_id, isbn13, regexp_replace(isbn13, '[- ]', '', 'g') AS norm FROM book
), c AS (
  SELECT *, CASE
    WHEN isbn13 IS NULL OR norm = '' THEN 'missing'
    WHEN NOT regexp_full_match(norm, '[0-9]{13}') THEN 'malformed'
    WHEN (SELECT sum(TRY_CAST(substr(norm, i, 1) AS INTEGER) * CASE WHEN i % 2 = 1 THEN 1 ELSE 3 END) FROM range(1, 14) t(i)) % 10 <> 0 THEN 'bad_check_digit'
    ELSE 'valid' END AS status
  FROM n
)
SELECT book_id, CASE WHEN status IN ('valid', 'bad_check_digit') THEN norm END AS isbn_normalized, status FROM c
