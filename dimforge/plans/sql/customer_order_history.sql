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
), last AS (
  SELECT order_bk, name, mt FROM (
    SELECT *, row_number() OVER (PARTITION BY order_bk ORDER BY mt DESC, step DESC) AS rn FROM life_long
  ) WHERE rn = 1
), lo AS (
  SELECT order_id_bk, any_value(fk_customer) AS fk_customer, count(*) AS line_count, sum(total_price)::DECIMAL(20,2) AS order_value
  FROM f_line GROUP BY 1
), lc AS (
  SELECT l.order_bk, l.fk_customer, l.received_at, last.name AS current_status, last.mt AS status_at
  FROM life_ts l JOIN last ON last.order_bk = l.order_bk
)
SELECT c.customer_bk AS customer_id, coalesce(lo.order_id_bk, lc.order_bk) AS order_id,
       coalesce(lo.line_count, 0)::BIGINT AS line_count, lo.order_value, lc.received_at, lc.current_status, lc.status_at
FROM lo FULL OUTER JOIN lc ON lc.order_bk = lo.order_id_bk
LEFT JOIN d_customer c ON c.customer_pk = coalesce(lo.fk_customer, lc.fk_customer)
