WITH n AS (
  SELECT *, nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS norm FROM store_customer
), m AS (
  SELECT *, CASE WHEN norm IS NULL THEN customer_id ELSE min(customer_id) OVER (PARTITION BY norm) END AS main FROM n
), sales AS (
  SELECT c.customer_bk, count(DISTINCT order_id_bk) AS orders, sum(total_price) AS revenue
  FROM f_line JOIN d_customer c ON c.customer_pk = fk_customer GROUP BY 1
)
SELECT main AS customer_id, arg_min(first_name, customer_id) FILTER (first_name IS NOT NULL) AS first_name,
       arg_min(last_name, customer_id) FILTER (last_name IS NOT NULL) AS last_name,
       max(CASE WHEN customer_id = main THEN email END) AS email, count(*)::BIGINT AS accounts,
       coalesce(sum(orders), 0)::BIGINT AS orders, coalesce(sum(revenue), 0)::DECIMAL(20,2) AS revenue
FROM m LEFT JOIN sales ON customer_bk = customer_id GROUP BY 1
