WITH m AS (
  SELECT (fk_date // 10000)::INTEGER AS year, (fk_date // 100 % 100)::INTEGER AS month,
         count(DISTINCT order_id_bk)::BIGINT AS orders, sum(total_price)::DECIMAL(20,2) AS revenue
  FROM f_line GROUP BY 1, 2
)
SELECT m.year, m.month, m.orders, m.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue IS NULL OR p.revenue = 0 THEN NULL
            ELSE ((m.revenue - p.revenue) / p.revenue)::DOUBLE END AS growth
FROM m LEFT JOIN m p ON p.year * 12 + p.month = m.year * 12 + m.month - 1
