SELECT order_bk AS order_id, 'lifecycle_only' AS side FROM f_life WHERE order_bk NOT IN (SELECT order_id_bk FROM f_line)
UNION ALL
SELECT DISTINCT order_id_bk, 'lines_only' FROM f_line WHERE order_id_bk NOT IN (SELECT order_bk FROM f_life)
