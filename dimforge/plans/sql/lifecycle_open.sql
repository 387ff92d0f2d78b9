SELECT order_pk, order_bk, fk_customer, fk_shipping_method, fk_date_ordered_received, fk_time_ordered_received,
       NULL::INTEGER AS fk_date_pending, NULL::INTEGER AS fk_time_pending,
       NULL::INTEGER AS fk_date_delivery_in_progress, NULL::INTEGER AS fk_time_delivery_in_progress,
       NULL::INTEGER AS fk_date_delivered, NULL::INTEGER AS fk_time_delivered,
       NULL::INTEGER AS fk_date_cancelled, NULL::INTEGER AS fk_time_cancelled,
       NULL::INTEGER AS fk_date_returned, NULL::INTEGER AS fk_time_returned
FROM f_life
