-- The 100 customers with the highest sales value.
WITH ov AS (SELECT o.customer_id, coalesce(t.v, 0) AS v FROM customer_orders o LEFT JOIN (
  SELECT order_number, sum(quantity * usd_amount) AS v FROM order_lines GROUP BY order_number) t
  USING (order_number) WHERE o.customer_id IN (SELECT id FROM customers)),
per AS (SELECT customer_id, count(*) AS orders, sum(v) AS usd FROM ov GROUP BY customer_id),
r AS (SELECT *, row_number() OVER (ORDER BY usd DESC, customer_id ASC) AS rank FROM per)
SELECT CAST(rank AS INTEGER) AS rank, r.customer_id, c.name, r.orders, CAST(r.usd AS DECIMAL(38, 2)) AS usd_amount
FROM r JOIN customers c ON c.id = r.customer_id WHERE rank <= 100
