-- Each order's stage in the order-to-payment cycle on 2024-06-30.
WITH i AS (SELECT invoice_number, order_number,
                  EXISTS (SELECT 1 FROM payments p WHERE p.invoice_number = i.invoice_number AND p.date <= DATE '2024-06-30') AS paid
           FROM invoices i WHERE date <= DATE '2024-06-30'),
c AS (SELECT o.order_number, o.date, count(i.invoice_number) AS n, count(CASE WHEN i.paid THEN 1 END) AS p
      FROM customer_orders o LEFT JOIN i USING (order_number) WHERE o.date <= DATE '2024-06-30' GROUP BY o.order_number, o.date)
SELECT order_number,
  CASE WHEN n = 0 THEN 'not_invoiced' WHEN p = 0 THEN 'unpaid' WHEN p < n THEN 'partly_paid' ELSE 'paid' END AS status,
  CAST(n AS INTEGER) AS invoices, CAST(p AS INTEGER) AS paid_invoices, CAST(DATE '2024-06-30' - date AS INTEGER) AS days_open
FROM c
