WITH life_ts AS (
  SELECT *, make_timestamp((fk_date_ordered_received // 10000)::BIGINT, (fk_date_ordered_received // 100 % 100)::BIGINT, (fk_date_ordered_received % 100)::BIGINT, (fk_time_ordered_received // 3600)::BIGINT, (fk_time_ordered_received // 60 % 60)::BIGINT, (fk_time_ordered_received % 60)::DOUBLE) AS received_at, make_timestamp((fk_date_pending // 10000)::BIGINT, (fk_date_pending // 100 % 100)::BIGINT, (fk_date_pending % 100)::BIGINT, (fk_time_pending // 3600)::BIGINT, (fk_time_pending // 60 % 60)::BIGINT, (fk_time_pending % 60)::DOUBLE) AS pending_at,
         make_timestamp((fk_date_delivery_in_progress // 10000)::BIGINT, (fk_date_delivery_in_progress // 100 % 100)::BIGINT, (fk_date_delivery_in_progress % 100)::BIGINT, (fk_time_delivery_in_progress // 3600)::BIGINT, (fk_time_delivery_in_progress // 60 % 60)::BIGINT, (fk_time_delivery_in_progress % 60)::DOUBLE) AS delivery_in_progress_at, make_timestamp((fk_date_delivered // 10000)::BIGINT, (fk_date_delivered // 100 % 100)::BIGINT, (fk_date_delivered % 100)::BIGINT, (fk_time_delivered // 3600)::BIGINT, (fk_time_delivered // 60 % 60)::BIGINT, (fk_time_delivered % 60)::DOUBLE) AS delivered_at,
         make_timestamp((fk_date_cancelled // 10000)::BIGINT, (fk_date_cancelled // 100 % 100)::BIGINT, (fk_date_cancelled % 100)::BIGINT, (fk_time_cancelled // 3600)::BIGINT, (fk_time_cancelled // 60 % 60)::BIGINT, (fk_time_cancelled % 60)::DOUBLE) AS cancelled_at, make_timestamp((fk_date_returned // 10000)::BIGINT, (fk_date_returned // 100 % 100)::BIGINT, (fk_date_returned % 100)::BIGINT, (fk_time_returned // 3600)::BIGINT, (fk_time_returned // 60 % 60)::BIGINT, (fk_time_returned % 60)::DOUBLE) AS returned_at
  FROM f_life
), life_long AS (
  SELECT order_bk, 1 AS step, 'received' AS name, received_at AS mt FROM life_ts WHERE received_at IS NOT NULL
  UNION ALL SELECT order_bk, 2, 'pending', pending_at FROM life_ts WHERE pending_at IS NOT NULL
  UNION ALL SELECT order_bk, 3, 'delivery_in_progress', delivery_in_progress_at FROM life_ts WHERE delivery_in_progress_at IS NOT NULL
  UNION ALL SELECT order_bk, 4, 'delivered', delivered_at FROM life_ts WHERE delivered_at IS NOT NULL
  UNION ALL SELECT order_bk, 5, 'cancelled', cancelled_at FROM life_ts WHERE cancelled_at IS NOT NULL
  UNION ALL SELECT order_bk, 6, 'returned', returned_at FROM life_ts WHERE returned_at IS NOT NULL
), pairs AS (
  SELECT * FROM (VALUES ('received_to_pending', 1, 2), ('pending_to_in_progress', 2, 3), ('in_progress_to_delivered', 3, 4),
                        ('delivered_to_returned', 4, 6), ('received_to_cancelled', 1, 5)) AS t(transition, a, b)
), d AS (
  SELECT s.method_id_bk AS method_id, p.transition, epoch(lb.mt - la.mt)::BIGINT AS duration
  FROM pairs p
  JOIN life_long la ON la.step = p.a
  JOIN life_long lb ON lb.step = p.b AND lb.order_bk = la.order_bk
  JOIN f_life l ON l.order_bk = la.order_bk
  JOIN d_ship s ON s.method_key_pk = l.fk_shipping_method
)
SELECT method_id, transition, count(*)::BIGINT AS orders, avg(duration)::DOUBLE AS mean_seconds,
       median(duration)::DOUBLE AS median_seconds
FROM d GROUP BY 1, 2
