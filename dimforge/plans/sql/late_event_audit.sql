WITH h AS (
  SELECT DISTINCT ON (history_id) * FROM order_history
), j AS (
  SELECT h.*, o.order_date, o.order_id IS NOT NULL AS known,
         CASE WHEN h.status_date IS NOT NULL THEN trunc(epoch_us(h.recorded_at - h.status_date) / 1000000)::BIGINT END AS lag_seconds
  FROM h LEFT JOIN cust_order o ON o.order_id = h.order_id
), r AS (
  SELECT history_id, 'null_date' AS reason, order_id, status_id, lag_seconds FROM j WHERE status_date IS NULL
  UNION ALL SELECT history_id, 'unknown_order', order_id, status_id, lag_seconds FROM j WHERE NOT known
  UNION ALL SELECT history_id, 'unknown_status', order_id, status_id, lag_seconds FROM j WHERE status_id NOT BETWEEN 1 AND 6
  UNION ALL SELECT history_id, 'before_order', order_id, status_id, lag_seconds FROM j WHERE status_date < order_date
  UNION ALL SELECT history_id, 'outside_calendar', order_id, status_id, lag_seconds FROM j
    WHERE status_date IS NOT NULL AND status_date::DATE NOT BETWEEN DATE '2019-01-01' AND DATE '2025-12-31'
  UNION ALL SELECT history_id, 'recorded_late', order_id, status_id, lag_seconds FROM j WHERE recorded_at > status_date + INTERVAL 24 HOUR
)
SELECT * FROM r
