-- Orders with no order lines.
SELECT order_number, customer_id, date, order_number IN (SELECT order_number FROM invoices) AS invoiced
FROM customer_orders WHERE order_number NOT IN (SELECT order_number FROM order_lines)
