-- The fact after daily loads from 2022-08-11 07:00 UTC; each order is tried at every load that sees something new of it.
WITH loads AS (SELECT TIMESTAMPTZ '2022-08-11 07:00:00+00' AS t0),
o AS (SELECT order_number, greatest(CAST(floor(epoch_us(created_at) / 86400e6 - epoch_us(t0) / 86400e6) AS BIGINT) + 1, 0) AS n FROM customer_orders, loads),
i AS (SELECT invoice_number, order_number, date, greatest(CAST(floor(epoch_us(created_at) / 86400e6 - epoch_us(t0) / 86400e6) AS BIGINT) + 1, 0) AS n FROM invoices, loads),
p AS (SELECT payment_number, invoice_number, date, greatest(CAST(floor(epoch_us(created_at) / 86400e6 - epoch_us(t0) / 86400e6) AS BIGINT) + 1, 0) AS n FROM payments, loads),
tries AS (
  SELECT order_number, n FROM i UNION SELECT order_number, n FROM o UNION SELECT i.order_number, p.n FROM p JOIN i USING (invoice_number)),
invoice_state AS (
  SELECT t.order_number, t.n, i.invoice_number, i.date IS NOT NULL AND count(p.n) > 0 AND count(p.n) = count(p.date) AS settled
  FROM tries t JOIN o ON o.order_number = t.order_number AND o.n <= t.n JOIN i ON i.order_number = t.order_number AND i.n <= t.n
  LEFT JOIN p ON p.invoice_number = i.invoice_number AND p.n <= t.n GROUP BY t.order_number, t.n, i.invoice_number, i.date),
order_state AS (SELECT order_number, n, bool_and(settled) AS settled FROM invoice_state GROUP BY ALL),
closed AS (SELECT order_number, min(n) AS n FROM order_state WHERE settled GROUP BY ALL),
whole AS ({fact_order_snapshot})
SELECT w.*, CAST(DATE '2022-08-11' + CAST(c.n AS INTEGER) AS DATE) AS closed_on
FROM whole w LEFT JOIN closed c USING (order_number) LEFT JOIN i USING (invoice_number) LEFT JOIN p USING (payment_number)
WHERE c.n IS NULL OR (i.n <= c.n AND p.n <= c.n)
