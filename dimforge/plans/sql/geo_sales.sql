SELECT CASE grouping(a.country_name, a.city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'total' END AS level,
       a.country_name, a.city, sum(f.total_price)::DECIMAL(20,2) AS revenue,
       count(DISTINCT f.order_id_bk)::BIGINT AS orders, count(DISTINCT f.fk_customer)::BIGINT AS customers
FROM f_line f JOIN d_address a ON a.address_pk = f.fk_address
GROUP BY ROLLUP (a.country_name, a.city)
