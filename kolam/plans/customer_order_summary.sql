-- One profile row per customer.
WITH ov AS (SELECT o.customer_id, o.date, t.q, t.v FROM customer_orders o LEFT JOIN (
  SELECT order_number, sum(quantity) AS q, sum(quantity * usd_amount) AS v FROM order_lines GROUP BY order_number) t
  USING (order_number))
SELECT c.id AS customer_id, count(ov.customer_id) AS orders, min(ov.date) AS first_order_date,
       max(ov.date) AS last_order_date, CAST(coalesce(sum(ov.q), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(ov.v), 0) AS DECIMAL(38, 2)) AS usd_amount
FROM customers c LEFT JOIN ov ON ov.customer_id = c.id GROUP BY c.id
