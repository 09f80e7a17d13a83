-- Child references to parents that do not exist.
SELECT 'order_lines' AS child_table, order_number AS missing_key, count(*) AS child_rows FROM order_lines
WHERE order_number IS NOT NULL AND order_number NOT IN (SELECT order_number FROM customer_orders) GROUP BY 2
UNION ALL
SELECT 'invoices', order_number, count(*) FROM invoices
WHERE order_number IS NOT NULL AND order_number NOT IN (SELECT order_number FROM customer_orders) GROUP BY 2
UNION ALL
SELECT 'payments', invoice_number, count(*) FROM payments
WHERE invoice_number IS NOT NULL AND invoice_number NOT IN (SELECT invoice_number FROM invoices) GROUP BY 2
