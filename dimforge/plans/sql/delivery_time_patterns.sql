WITH d AS (
  SELECT s.method_id_bk AS method_id, ((make_date((fk_date_delivered // 10000)::INTEGER, (fk_date_delivered // 100 % 100)::INTEGER, (fk_date_delivered % 100)::INTEGER) - make_date((fk_date_ordered_received // 10000)::INTEGER, (fk_date_ordered_received // 100 % 100)::INTEGER, (fk_date_ordered_received % 100)::INTEGER)) * 86400 + fk_time_delivered - fk_time_ordered_received)::BIGINT AS duration
  FROM f_life l JOIN d_ship s ON s.method_key_pk = l.fk_shipping_method
  WHERE fk_date_ordered_received IS NOT NULL AND fk_date_delivered IS NOT NULL
)
SELECT method_id, count(*)::BIGINT AS orders, min(duration)::BIGINT AS min_seconds, avg(duration)::DOUBLE AS mean_seconds,
       median(duration)::DOUBLE AS median_seconds, max(duration)::BIGINT AS max_seconds
FROM d GROUP BY 1
