SELECT line_id, order_id, reason FROM l_class WHERE reason IS NOT NULL
