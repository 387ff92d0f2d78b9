SELECT l.customer_id, c.first_name, c.last_name, l.address_id, a.street_number, a.street_name, a.city, a.country_name, l.address_status
FROM d_cust_add l JOIN d_customer c ON c.customer_bk = l.customer_id JOIN d_address a ON a.address_bk = l.address_id
