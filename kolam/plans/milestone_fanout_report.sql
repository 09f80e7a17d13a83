-- Orders with more than one fact row because of several invoices or payments.
WITH i AS (SELECT i.invoice_number, i.order_number, (SELECT count(*) FROM payments p WHERE p.invoice_number = i.invoice_number) AS n
           FROM invoices i WHERE i.order_number IN (SELECT order_number FROM customer_orders))
SELECT order_number, CAST(count(*) AS INTEGER) AS invoices, CAST(sum(n) AS INTEGER) AS payments,
       CAST(sum(greatest(n, 1)) AS INTEGER) AS fact_rows
FROM i GROUP BY order_number HAVING sum(greatest(n, 1)) > 1
