WITH v AS (SELECT order_id_bk, sum(total_price) AS value FROM f_line GROUP BY 1)
SELECT (10 * floor(value / 10))::DECIMAL(20,2) AS bucket_low, (10 * floor(value / 10) + 10)::DECIMAL(20,2) AS bucket_high,
       count(*)::BIGINT AS orders, sum(value)::DECIMAL(20,2) AS value_sum
FROM v GROUP BY 1, 2
