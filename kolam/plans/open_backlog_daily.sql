-- The backlog of each day, counted anew from all documents dated up to then.
WITH worth AS (SELECT order_number, sum(quantity * usd_amount) AS usd FROM order_lines GROUP BY ALL),
days AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS day FROM customer_orders),
invoice_days AS (
  SELECT order_number, i.date AS invoiced, min(p.date) AS paid
  FROM invoices i LEFT JOIN payments p USING (invoice_number) WHERE i.date IS NOT NULL GROUP BY order_number, invoice_number, i.date),
state AS (
  SELECT day, order_number, any_value(usd) AS usd, count(invoiced) AS invoices,
         count(invoiced) FILTER (WHERE paid IS NULL OR paid > day) AS unpaid
  FROM days JOIN customer_orders o ON o.date <= day LEFT JOIN worth USING (order_number)
  LEFT JOIN invoice_days i ON i.order_number = o.order_number AND invoiced <= day GROUP BY day, o.order_number)
SELECT day AS date, count(order_number) AS orders, count(order_number) FILTER (WHERE invoices = 0) AS awaiting_invoice,
       count(order_number) FILTER (WHERE unpaid > 0) AS awaiting_payment,
       CAST(ifnull(sum(usd) FILTER (WHERE invoices = 0 OR unpaid > 0), 0) AS DECIMAL(38, 2)) AS open_usd_amount
FROM days LEFT JOIN state USING (day) GROUP BY day
