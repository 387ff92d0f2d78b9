WITH h AS (
  SELECT DISTINCT ON (history_id) * FROM order_history WHERE status_date IS NOT NULL
), s AS (
  SELECT order_id, status_id AS from_status,
         lead(status_id) OVER (PARTITION BY order_id ORDER BY status_date, status_id, history_id) AS to_status
  FROM h
)
SELECT from_status, to_status, count(*)::BIGINT AS transitions, count(DISTINCT order_id)::BIGINT AS orders
FROM s WHERE to_status IS NOT NULL GROUP BY 1, 2
