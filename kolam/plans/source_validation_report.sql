-- Violation counts per source table and check.
WITH g AS (SELECT order_number, line_number, product_id, quantity, usd_amount, count(*) AS n FROM order_lines GROUP BY ALL)
SELECT 'customers' AS table_name, 'null_name' AS check_name, count(*) FILTER (WHERE name IS NULL) AS violations FROM customers
UNION ALL SELECT 'customer_orders', 'null_customer', count(*) FILTER (WHERE customer_id IS NULL) FROM customer_orders
UNION ALL SELECT 'customer_orders', 'unknown_customer', count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers)) FROM customer_orders
UNION ALL SELECT 'customer_orders', 'null_date', count(*) FILTER (WHERE date IS NULL) FROM customer_orders
UNION ALL SELECT 'order_lines', 'orphan_order', count(*) FILTER (WHERE order_number NOT IN (SELECT order_number FROM customer_orders)) FROM order_lines
UNION ALL SELECT 'order_lines', 'null_product', count(*) FILTER (WHERE product_id IS NULL) FROM order_lines
UNION ALL SELECT 'order_lines', 'unknown_product', count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)) FROM order_lines
UNION ALL SELECT 'order_lines', 'null_quantity', count(*) FILTER (WHERE quantity IS NULL) FROM order_lines
UNION ALL SELECT 'order_lines', 'nonpositive_quantity', count(*) FILTER (WHERE quantity <= 0) FROM order_lines
UNION ALL SELECT 'order_lines', 'null_amount', count(*) FILTER (WHERE usd_amount IS NULL) FROM order_lines
UNION ALL SELECT 'order_lines', 'repeated_row', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM g
UNION ALL SELECT 'invoices', 'orphan_order', count(*) FILTER (WHERE order_number NOT IN (SELECT order_number FROM customer_orders)) FROM invoices
UNION ALL SELECT 'invoices', 'null_date', count(*) FILTER (WHERE date IS NULL) FROM invoices
UNION ALL SELECT 'invoices', 'before_order', count(*) FROM invoices i JOIN customer_orders o USING (order_number) WHERE i.date < o.date
UNION ALL SELECT 'payments', 'orphan_invoice', count(*) FILTER (WHERE invoice_number NOT IN (SELECT invoice_number FROM invoices)) FROM payments
UNION ALL SELECT 'payments', 'null_date', count(*) FILTER (WHERE date IS NULL) FROM payments
UNION ALL SELECT 'payments', 'before_invoice', count(*) FROM payments p JOIN invoices i USING (invoice_number) WHERE p.date < i.date
