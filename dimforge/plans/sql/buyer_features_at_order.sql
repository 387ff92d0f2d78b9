WITH o AS (
  SELECT order_id_bk AS order_id, c.customer_bk AS customer_id, sum(total_price) AS order_value,
         strptime(fk_date::VARCHAR, '%Y%m%d') + to_seconds(fk_time) AS ordered_at
  FROM f_line JOIN d_customer c ON c.customer_pk = fk_customer GROUP BY 1, 2, fk_date, fk_time
), e AS (
  SELECT c.customer_bk AS customer_id, strptime(fk_date_returned::VARCHAR, '%Y%m%d') + to_seconds(fk_time_returned) AS returned_at,
         strptime(fk_date_cancelled::VARCHAR, '%Y%m%d') + to_seconds(fk_time_cancelled) AS cancelled_at
  FROM f_life JOIN d_customer c ON c.customer_pk = fk_customer
), p AS (
  SELECT o.order_id, count(x.order_id) AS n, coalesce(sum(x.order_value), 0) AS v, max(x.ordered_at) AS latest
  FROM o LEFT JOIN o x ON x.customer_id = o.customer_id AND x.ordered_at < o.ordered_at GROUP BY 1
), q AS (
  SELECT o.order_id, count(*) FILTER (returned_at < o.ordered_at) AS r, count(*) FILTER (cancelled_at < o.ordered_at) AS c
  FROM o LEFT JOIN e ON e.customer_id = o.customer_id GROUP BY 1
)
SELECT order_id, customer_id, ordered_at, order_value::DECIMAL(20,2) AS order_value, n::BIGINT AS earlier_orders,
       v::DECIMAL(20,2) AS earlier_value, date_diff('second', latest, ordered_at)::BIGINT AS seconds_since_previous,
       r::BIGINT AS earlier_returns, c::BIGINT AS earlier_cancellations
FROM o JOIN p USING (order_id) JOIN q USING (order_id)
