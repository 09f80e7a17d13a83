-- Orders with an open fact row (the fact written out in join form).
WITH f AS (SELECT o.order_number, i.date AS idate, p.date AS pdate FROM customer_orders o
  LEFT JOIN invoices i ON i.order_number = o.order_number LEFT JOIN payments p ON p.invoice_number = i.invoice_number)
SELECT order_number, count(CASE WHEN idate IS NULL OR pdate IS NULL THEN 1 END) AS open_rows, count(*) AS fact_rows
FROM f GROUP BY order_number HAVING count(CASE WHEN idate IS NULL OR pdate IS NULL THEN 1 END) > 0
