SELECT customer_id, count(*)::BIGINT AS active_addresses, list_sort(list(address_id)) AS address_ids
FROM d_cust_add WHERE address_status = 'Active' GROUP BY 1 HAVING count(*) >= 2
