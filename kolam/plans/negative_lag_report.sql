-- Documents dated before the document they follow.
SELECT 'invoice' AS kind, i.invoice_number AS document, i.order_number AS parent, CAST(i.date - o.date AS INTEGER) AS lag_days
FROM invoices i JOIN customer_orders o USING (order_number) WHERE i.date < o.date
UNION ALL
SELECT 'payment', p.payment_number, p.invoice_number, CAST(p.date - i.date AS INTEGER)
FROM payments p JOIN invoices i USING (invoice_number) WHERE p.date < i.date
