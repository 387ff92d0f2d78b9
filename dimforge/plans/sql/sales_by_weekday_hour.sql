SELECT isodow(make_date((fk_date // 10000)::INTEGER, (fk_date // 100 % 100)::INTEGER, (fk_date % 100)::INTEGER))::INTEGER AS iso_weekday,
       (fk_time // 3600)::INTEGER AS hour, count(DISTINCT order_id_bk)::BIGINT AS orders, sum(total_price)::DECIMAL(20,2) AS revenue
FROM f_line
GROUP BY 1, 2
