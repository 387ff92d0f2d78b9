WITH n AS (
  SELECT DISTINCT customer_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_norm FROM store_customer
  WHERE email IS NOT NULL
)
SELECT email_norm, count(*)::BIGINT AS customer_count, list_sort(list(customer_id)) AS customer_ids
FROM n WHERE email_norm <> '' GROUP BY 1 HAVING count(*) >= 2
