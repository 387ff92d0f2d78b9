SELECT order_id, fk_date AS date_sk, fk_time AS time_sk, in_cal AS in_calendar FROM o_res
