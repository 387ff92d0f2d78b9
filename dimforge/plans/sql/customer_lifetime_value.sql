WITH per AS (
  SELECT c.customer_bk AS customer_id, f.fk_date // 10000 * 12 + f.fk_date // 100 % 100 - 1 AS m,
         count(DISTINCT f.order_id_bk)::BIGINT AS orders, sum(f.total_price)::DECIMAL(20,2) AS revenue
  FROM f_line f JOIN d_customer c ON c.customer_pk = f.fk_customer GROUP BY 1, 2
), started AS (
  SELECT *, min(m) OVER (PARTITION BY customer_id) AS cohort FROM per
)
SELECT customer_id, (cohort // 12)::INTEGER AS cohort_year, (cohort % 12 + 1)::INTEGER AS cohort_month,
       (m - cohort)::INTEGER AS months_since, orders, revenue,
       (sum(revenue) OVER (PARTITION BY customer_id ORDER BY m))::DECIMAL(20,2) AS cumulative_revenue
FROM started
