WITH ls AS (
  SELECT s.method_id_bk AS method_id, (fk_date // 10000)::INTEGER AS year, (fk_date // 100 % 100)::INTEGER AS month,
         count(DISTINCT order_id_bk) AS line_orders, sum(total_price) AS revenue
  FROM f_line f JOIN d_ship s ON s.method_key_pk = f.fk_ship_method GROUP BY 1, 2, 3
), cs AS (
  SELECT s.method_id_bk AS method_id, (fk_date_ordered_received // 10000)::INTEGER AS year,
         (fk_date_ordered_received // 100 % 100)::INTEGER AS month, count(*) AS received_orders,
         count(fk_date_delivered) AS delivered_orders
  FROM f_life l JOIN d_ship s ON s.method_key_pk = l.fk_shipping_method GROUP BY 1, 2, 3
)
SELECT coalesce(ls.method_id, cs.method_id) AS method_id, coalesce(ls.year, cs.year) AS year, coalesce(ls.month, cs.month) AS month,
       coalesce(ls.line_orders, 0)::BIGINT AS line_orders, coalesce(ls.revenue, 0)::DECIMAL(20,2) AS revenue,
       coalesce(cs.received_orders, 0)::BIGINT AS received_orders, coalesce(cs.delivered_orders, 0)::BIGINT AS delivered_orders
FROM ls FULL OUTER JOIN cs ON ls.method_id = cs.method_id AND ls.year = cs.year AND ls.month = cs.month
