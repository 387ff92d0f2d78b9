-- Warehouse tables as common table expressions over the source tables.
-- Surrogate keys are the rank of the business key, the numbering the Spark jobs produce.
d_ship AS (
  SELECT row_number() OVER (ORDER BY method_id)::BIGINT AS method_key_pk, method_id AS method_id_bk,
         method_name, cost::DECIMAL(10,2) AS cost
  FROM shipping_method
),
d_address AS (
  SELECT row_number() OVER (ORDER BY a.address_id)::BIGINT AS address_pk, a.address_id AS address_bk,
         a.street_number, a.street_name, a.city, a.country_id, n.n_name AS country_name
  FROM address a JOIN nation n ON a.country_id = n.n_nationkey
),
d_link_rows AS (
  SELECT customer_id, address_id, min(status_id) AS status_id_bk
  FROM customer_address
  WHERE status_id IN (1, 2)
    AND customer_id IN (SELECT customer_id FROM store_customer)
    AND address_id IN (SELECT address_bk FROM d_address)
  GROUP BY customer_id, address_id
),
d_cust_add AS (
  SELECT row_number() OVER (ORDER BY customer_id, address_id)::BIGINT AS cust_add_pk, customer_id, address_id,
         status_id_bk, CASE status_id_bk WHEN 1 THEN 'Active' WHEN 2 THEN 'Inactive' END AS address_status
  FROM d_link_rows
),
d_current_link AS (
  SELECT customer_id, address_id, status_id_bk FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY status_id_bk, address_id DESC) AS rn
    FROM d_link_rows
  ) WHERE rn = 1
),
d_customer AS (
  SELECT row_number() OVER (ORDER BY c.customer_id)::BIGINT AS customer_pk, c.customer_id AS customer_bk,
         c.first_name, c.last_name, c.email, l.address_id, l.status_id_bk AS status_id, NULL::INTEGER AS ssc
  FROM store_customer c LEFT JOIN d_current_link l ON l.customer_id = c.customer_id
),
d_author AS (
  SELECT row_number() OVER (ORDER BY author_id)::BIGINT AS author_pk, author_id AS author_bk, author_name
  FROM author
),
d_book AS (
  SELECT row_number() OVER (ORDER BY b.book_id)::BIGINT AS book_key_pk, b.book_id AS book_id_bk, b.title, b.isbn13,
         l.language_id, l.language_code, l.language_name, b.num_pages, b.publication_date,
         p.publisher_id, p.publisher_name
  FROM book b
  JOIN book_language l ON b.language_id = l.language_id
  JOIN publisher p ON b.publisher_id = p.publisher_id
),
d_bridge_pairs AS (
  SELECT DISTINCT ba.book_id AS book_bk, ba.author_id AS author_bk, b.book_key_pk AS book_key_fk, a.author_pk AS author_key_fk
  FROM book_author ba
  JOIN d_book b ON b.book_id_bk = ba.book_id
  JOIN d_author a ON a.author_bk = ba.author_id
),
d_bridge_n AS (
  SELECT *, count(*) OVER (PARTITION BY book_bk) AS n FROM d_bridge_pairs
),
d_book_author AS (
  SELECT row_number() OVER (ORDER BY book_bk, author_bk)::BIGINT AS book_author_pk, book_key_fk, author_key_fk,
         book_bk, author_bk,
         ((((20000 + n) // (2 * n)) + 50) // 100 / 100.0)::DECIMAL(3,2) AS weighting_factor,
         TIMESTAMP '2025-01-01 00:00:00' AS dwh_insert_date
  FROM d_bridge_n
),
o_res AS (
  SELECT o.order_id, o.order_date, c.customer_pk AS fk_customer, s.method_key_pk AS fk_ship_method,
         s.cost AS ship_method_cost, a.address_pk AS fk_address,
         (year(o.order_date)*10000 + month(o.order_date)*100 + day(o.order_date))::INTEGER AS fk_date,
         CASE WHEN o.order_date IS NULL THEN NULL ELSE least(floor(epoch(o.order_date - date_trunc('day', o.order_date)) + 0.5), 86399) END::INTEGER AS fk_time,
         coalesce(o.order_date::DATE BETWEEN DATE '2019-01-01' AND DATE '2025-12-31', false) AS in_cal
  FROM cust_order o
  LEFT JOIN d_customer c ON c.customer_bk = o.customer_id
  LEFT JOIN d_ship s ON s.method_id_bk = o.shipping_method_id
  LEFT JOIN d_address a ON a.address_bk = o.dest_address_id
),
l_class AS (
  SELECT ol.line_id, ol.order_id, ol.price, b.book_key_pk AS fk_book, o.fk_customer, o.fk_address, o.fk_ship_method,
         o.fk_date, o.fk_time, o.ship_method_cost,
         CASE
           WHEN o.order_id IS NULL THEN 'no_order'
           WHEN b.book_key_pk IS NULL THEN 'no_book'
           WHEN o.fk_customer IS NULL THEN 'no_customer'
           WHEN o.fk_ship_method IS NULL OR o.ship_method_cost IS NULL THEN 'no_ship_method'
           WHEN o.fk_address IS NULL THEN 'no_address'
           WHEN NOT o.in_cal THEN 'no_date'
           WHEN ol.price IS NULL THEN 'null_price'
           WHEN abs(ol.price + o.ship_method_cost) >= 100000000 THEN 'overflow'
         END AS reason
  FROM order_line ol
  LEFT JOIN o_res o ON o.order_id = ol.order_id
  LEFT JOIN d_book b ON b.book_id_bk = ol.book_id
),
f_line AS (
  SELECT row_number() OVER (ORDER BY line_id, order_id)::BIGINT AS sales_order_pk, line_id AS order_line_bk,
         order_id AS order_id_bk, fk_book, fk_customer, fk_address, fk_ship_method, fk_date, fk_time,
         ship_method_cost, price, 1::SMALLINT AS qty, (price + ship_method_cost)::DECIMAL(10,2) AS total_price
  FROM l_class WHERE reason IS NULL
),
ev AS (
  SELECT order_id, status_id, status_date FROM order_history
  WHERE status_id BETWEEN 1 AND 6 AND status_date IS NOT NULL
    AND status_date::DATE BETWEEN DATE '2019-01-01' AND DATE '2025-12-31'
),
ev_min AS (
  SELECT order_id,
    min(status_date) FILTER (WHERE status_id = 1) AS t1,
    min(status_date) FILTER (WHERE status_id = 2) AS t2,
    min(status_date) FILTER (WHERE status_id = 3) AS t3,
    min(status_date) FILTER (WHERE status_id = 4) AS t4,
    min(status_date) FILTER (WHERE status_id = 5) AS t5,
    min(status_date) FILTER (WHERE status_id = 6) AS t6
  FROM ev GROUP BY order_id
),
elig AS (
  SELECT o.order_id, c.customer_pk AS fk_customer, s.method_key_pk AS fk_shipping_method
  FROM cust_order o
  JOIN d_customer c ON c.customer_bk = o.customer_id
  JOIN d_ship s ON s.method_id_bk = o.shipping_method_id
),
f_life AS (
  SELECT row_number() OVER (ORDER BY e.order_id)::BIGINT AS order_pk, e.order_id AS order_bk, e.fk_customer,
    e.fk_shipping_method,
    (year(m.t1)*10000 + month(m.t1)*100 + day(m.t1))::INTEGER AS fk_date_ordered_received,
    CASE WHEN m.t1 IS NULL THEN NULL ELSE least(floor(epoch(m.t1 - date_trunc('day', m.t1)) + 0.5), 86399) END::INTEGER AS fk_time_ordered_received,
    (year(m.t2)*10000 + month(m.t2)*100 + day(m.t2))::INTEGER AS fk_date_pending,
    CASE WHEN m.t2 IS NULL THEN NULL ELSE least(floor(epoch(m.t2 - date_trunc('day', m.t2)) + 0.5), 86399) END::INTEGER AS fk_time_pending,
    (year(m.t3)*10000 + month(m.t3)*100 + day(m.t3))::INTEGER AS fk_date_delivery_in_progress,
    CASE WHEN m.t3 IS NULL THEN NULL ELSE least(floor(epoch(m.t3 - date_trunc('day', m.t3)) + 0.5), 86399) END::INTEGER AS fk_time_delivery_in_progress,
    (year(m.t4)*10000 + month(m.t4)*100 + day(m.t4))::INTEGER AS fk_date_delivered,
    CASE WHEN m.t4 IS NULL THEN NULL ELSE least(floor(epoch(m.t4 - date_trunc('day', m.t4)) + 0.5), 86399) END::INTEGER AS fk_time_delivered,
    (year(m.t5)*10000 + month(m.t5)*100 + day(m.t5))::INTEGER AS fk_date_cancelled,
    CASE WHEN m.t5 IS NULL THEN NULL ELSE least(floor(epoch(m.t5 - date_trunc('day', m.t5)) + 0.5), 86399) END::INTEGER AS fk_time_cancelled,
    (year(m.t6)*10000 + month(m.t6)*100 + day(m.t6))::INTEGER AS fk_date_returned,
    CASE WHEN m.t6 IS NULL THEN NULL ELSE least(floor(epoch(m.t6 - date_trunc('day', m.t6)) + 0.5), 86399) END::INTEGER AS fk_time_returned
  FROM elig e JOIN ev_min m ON m.order_id = e.order_id
  WHERE m.t1 IS NOT NULL
),
