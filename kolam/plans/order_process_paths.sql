-- The order of each order's dated documents as letters, with counts and durations per path.
WITH documents AS (
  SELECT order_number, date, 'O' AS kind, 0 AS stage FROM customer_orders
  UNION ALL SELECT order_number, date, 'I', 1 FROM invoices
  UNION ALL SELECT order_number, p.date, 'P', 2 FROM payments p JOIN invoices USING (invoice_number)),
paths AS (
  SELECT order_number, ifnull(string_agg(kind, '' ORDER BY date, stage) FILTER (WHERE date IS NOT NULL), '') AS path, max(date) - min(date) AS days
  FROM documents SEMI JOIN customer_orders USING (order_number) GROUP BY order_number)
SELECT path, count(*) AS orders, CAST(median(days) AS DOUBLE) AS median_days, CAST(max(days) AS INTEGER) AS max_days FROM paths GROUP BY path
