-- Rows recorded more than 7 whole days after the start of their business date.
WITH r AS (
  SELECT 'customer_orders' AS table_name, order_number AS row_key, date, created_at FROM customer_orders
  UNION ALL SELECT 'invoices', invoice_number, date, created_at FROM invoices
  UNION ALL SELECT 'payments', payment_number, date, created_at FROM payments)
SELECT table_name, row_key, date, created_at,
       CAST(floor((epoch_us(created_at) - epoch_us(CAST(date AS TIMESTAMP))) / 86400000000) AS INTEGER) AS delay_days
FROM r WHERE date IS NOT NULL
  AND floor((epoch_us(created_at) - epoch_us(CAST(date AS TIMESTAMP))) / 86400000000) > 7
