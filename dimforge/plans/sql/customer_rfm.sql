WITH per AS (
  SELECT c.customer_bk AS customer_id,
         (DATE '2025-01-01' - make_date((max(f.fk_date) // 10000)::INTEGER, (max(f.fk_date) // 100 % 100)::INTEGER, (max(f.fk_date) % 100)::INTEGER))::INTEGER AS recency_days,
         count(DISTINCT f.order_id_bk)::BIGINT AS frequency, sum(f.total_price)::DECIMAL(20,2) AS monetary
  FROM f_line f JOIN d_customer c ON c.customer_pk = f.fk_customer GROUP BY 1
), r AS (
  SELECT *, rank() OVER (ORDER BY recency_days DESC) AS rr, rank() OVER (ORDER BY frequency) AS fr,
         rank() OVER (ORDER BY monetary) AS mr, count(*) OVER () AS n
  FROM per
)
SELECT customer_id, recency_days, frequency, monetary,
       (1 + floor(5 * (rr - 1) / n))::INTEGER AS r_score, (1 + floor(5 * (fr - 1) / n))::INTEGER AS f_score,
       (1 + floor(5 * (mr - 1) / n))::INTEGER AS m_score
FROM r
