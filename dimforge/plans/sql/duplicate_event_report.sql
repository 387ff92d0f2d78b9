SELECT order_id, status_id, count(*)::BIGINT AS row_count, count(DISTINCT history_id)::BIGINT AS distinct_events,
       min(status_date) AS first_status_date, max(status_date) AS last_status_date
FROM order_history GROUP BY 1, 2 HAVING count(*) >= 2
