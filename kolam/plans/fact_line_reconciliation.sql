-- Fact totals against order lines (the fact in join-then-group form).
WITH f AS (
  SELECT o.order_number, i.invoice_number, p.payment_number, CAST(coalesce(sum(ol.quantity), 0) AS BIGINT) AS q
  FROM customer_orders o
  LEFT JOIN invoices i ON i.order_number = o.order_number
  LEFT JOIN payments p ON p.invoice_number = i.invoice_number
  LEFT JOIN order_lines ol ON ol.order_number = o.order_number
  GROUP BY o.order_number, i.invoice_number, p.payment_number),
per AS (SELECT order_number, count(*) AS n, sum(q) AS naive, any_value(q) AS q FROM f GROUP BY order_number)
SELECT CAST(sum(n) AS BIGINT) AS fact_rows, count(*) AS orders, CAST(sum(naive) AS BIGINT) AS naive_quantity,
       CAST(sum(q) AS BIGINT) AS order_quantity,
       (SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT) FROM order_lines
        WHERE order_number IN (SELECT order_number FROM customer_orders)) AS line_quantity
FROM per
