WITH reached AS (
  SELECT order_bk,
         unnest(['received', 'pending', 'delivery_in_progress', 'delivered', 'cancelled', 'returned']) AS status,
         unnest([1, 2, 3, 4, 5, 6]) AS step,
         unnest([fk_date_ordered_received::BIGINT * 100000 + fk_time_ordered_received,
                 fk_date_pending::BIGINT * 100000 + fk_time_pending,
                 fk_date_delivery_in_progress::BIGINT * 100000 + fk_time_delivery_in_progress,
                 fk_date_delivered::BIGINT * 100000 + fk_time_delivered,
                 fk_date_cancelled::BIGINT * 100000 + fk_time_cancelled,
                 fk_date_returned::BIGINT * 100000 + fk_time_returned]) AS reached_at
  FROM f_life
), latest AS (
  SELECT order_bk, arg_max(status, reached_at * 10 + step) AS status FROM reached WHERE reached_at IS NOT NULL GROUP BY 1
), per AS (
  SELECT order_id_bk, fk_date // 100 AS ym, sum(price * qty) AS goods, max(ship_method_cost) AS shipping
  FROM f_line GROUP BY 1, 2
)
SELECT (ym // 100)::INTEGER AS year, (ym % 100)::INTEGER AS month, coalesce(status, 'unknown') AS outcome,
       count(*)::BIGINT AS orders, sum(goods)::DECIMAL(20,2) AS goods, sum(shipping)::DECIMAL(20,2) AS shipping,
       (sum(goods) + sum(shipping))::DECIMAL(20,2) AS charged
FROM per LEFT JOIN latest ON order_bk = order_id_bk GROUP BY 1, 2, 3
