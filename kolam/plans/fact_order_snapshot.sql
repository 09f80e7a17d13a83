-- The accumulating fact: each order with its line totals, then its invoices and their payments.
WITH value_of AS (
  SELECT order_number, sum(quantity) AS units, sum(quantity * usd_amount) AS usd FROM order_lines GROUP BY ALL),
documents AS (
  SELECT inv.order_number, inv.invoice_number, inv.date AS invoiced_on, pay.payment_number, pay.date AS paid_on
  FROM invoices inv LEFT JOIN payments pay USING (invoice_number)),
headers AS (
  SELECT order_number, date AS ordered_on, CASE WHEN customer_id IN (SELECT id FROM customers) THEN customer_id END AS customer_id
  FROM customer_orders)
SELECT CAST(strftime(ordered_on, '%Y%m%d') AS INTEGER) AS order_date_id,
       CAST(strftime(invoiced_on, '%Y%m%d') AS INTEGER) AS invoice_date_id,
       CAST(strftime(paid_on, '%Y%m%d') AS INTEGER) AS payment_date_id,
       customer_id, order_number, invoice_number, payment_number,
       CAST(ifnull(units, 0) AS INTEGER) AS total_order_quantity, CAST(ifnull(usd, 0) AS DECIMAL(38, 2)) AS total_order_usd_amount,
       CAST(ifnull(date_diff('day', ordered_on, invoiced_on), 0) AS INTEGER) AS order_to_invoice_lag_days,
       CAST(ifnull(date_diff('day', invoiced_on, paid_on), 0) AS INTEGER) AS invoice_to_payment_lag_days
FROM headers LEFT JOIN value_of USING (order_number) LEFT JOIN documents USING (order_number)
