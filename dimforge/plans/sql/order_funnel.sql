WITH c AS (
  SELECT count(fk_date_ordered_received) AS r, count(fk_date_pending) AS p, count(fk_date_delivery_in_progress) AS i,
         count(fk_date_delivered) AS d, count(fk_date_cancelled) AS x, count(fk_date_returned) AS t
  FROM f_life
)
SELECT 'received' AS milestone, 1 AS step, r::BIGINT AS orders, (r / r)::DOUBLE AS share FROM c
UNION ALL SELECT 'pending', 2, p::BIGINT, (p / r)::DOUBLE FROM c
UNION ALL SELECT 'delivery_in_progress', 3, i::BIGINT, (i / r)::DOUBLE FROM c
UNION ALL SELECT 'delivered', 4, d::BIGINT, (d / r)::DOUBLE FROM c
UNION ALL SELECT 'cancelled', 5, x::BIGINT, (x / r)::DOUBLE FROM c
UNION ALL SELECT 'returned', 6, t::BIGINT, (t / r)::DOUBLE FROM c
