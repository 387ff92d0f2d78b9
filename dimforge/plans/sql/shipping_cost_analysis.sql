WITH per_order AS (
  SELECT fk_ship_method, order_id_bk, count(*) AS n, max(ship_method_cost) AS once, sum(ship_method_cost) AS stored
  FROM f_line GROUP BY 1, 2
)
SELECT s.method_id_bk AS method_id, s.method_name, count(*)::BIGINT AS orders, sum(n)::BIGINT AS lines,
       sum(once)::DECIMAL(20,2) AS cost_per_order_total, sum(stored)::DECIMAL(20,2) AS cost_as_stored
FROM per_order p JOIN d_ship s ON s.method_key_pk = p.fk_ship_method
GROUP BY 1, 2
