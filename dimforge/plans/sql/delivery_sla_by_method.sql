WITH d AS (
  SELECT s.method_id_bk AS method_id, (fk_date_ordered_received // 10000)::INTEGER AS year, ((make_date((fk_date_delivered // 10000)::INTEGER, (fk_date_delivered // 100 % 100)::INTEGER, (fk_date_delivered % 100)::INTEGER) - make_date((fk_date_ordered_received // 10000)::INTEGER, (fk_date_ordered_received // 100 % 100)::INTEGER, (fk_date_ordered_received % 100)::INTEGER)) * 86400 + fk_time_delivered - fk_time_ordered_received)::BIGINT AS duration
  FROM f_life l JOIN d_ship s ON s.method_key_pk = l.fk_shipping_method
  WHERE fk_date_ordered_received IS NOT NULL AND fk_date_delivered IS NOT NULL
)
SELECT method_id, year, count(*)::BIGINT AS delivered, count(*) FILTER (WHERE duration <= 259200)::BIGINT AS within_sla,
       (count(*) FILTER (WHERE duration <= 259200) / count(*))::DOUBLE AS share
FROM d GROUP BY 1, 2
