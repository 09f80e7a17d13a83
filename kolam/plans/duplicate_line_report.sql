-- Order-line rows stored more than once.
SELECT order_number, line_number, product_id, quantity, usd_amount, count(*) AS copies
FROM order_lines GROUP BY ALL HAVING count(*) > 1
