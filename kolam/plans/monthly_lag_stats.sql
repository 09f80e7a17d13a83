-- Invoice and payment lag statistics per order month.
WITH il AS (SELECT CAST(strftime(o.date, '%Y%m') AS INTEGER) AS month, i.date - o.date AS lag
            FROM invoices i JOIN customer_orders o USING (order_number) WHERE i.date IS NOT NULL AND o.date IS NOT NULL),
pl AS (SELECT CAST(strftime(o.date, '%Y%m') AS INTEGER) AS month, p.date - i.date AS lag
       FROM payments p JOIN invoices i USING (invoice_number) JOIN customer_orders o USING (order_number)
       WHERE p.date IS NOT NULL AND i.date IS NOT NULL AND o.date IS NOT NULL),
m AS (SELECT month FROM il UNION SELECT month FROM pl)
SELECT m.month,
  (SELECT count(*) FROM il WHERE il.month = m.month) AS invoices,
  (SELECT avg(lag) FROM il WHERE il.month = m.month) AS avg_invoice_lag,
  (SELECT CAST(max(lag) AS INTEGER) FROM il WHERE il.month = m.month) AS max_invoice_lag,
  (SELECT count(*) FROM pl WHERE pl.month = m.month) AS payments,
  (SELECT avg(lag) FROM pl WHERE pl.month = m.month) AS avg_payment_lag,
  (SELECT CAST(max(lag) AS INTEGER) FROM pl WHERE pl.month = m.month) AS max_payment_lag
FROM m
