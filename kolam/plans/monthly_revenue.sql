-- Orders, lines, units and value per order month.
WITH ov AS (SELECT o.order_number, o.date, t.lines, t.q, t.v FROM customer_orders o LEFT JOIN (
  SELECT order_number, count(*) AS lines, sum(quantity) AS q, sum(quantity * usd_amount) AS v
  FROM order_lines GROUP BY order_number) t USING (order_number) WHERE o.date IS NOT NULL)
SELECT CAST(strftime(date, '%Y%m') AS INTEGER) AS month, count(*) AS orders,
       CAST(coalesce(sum(lines), 0) AS BIGINT) AS lines, CAST(coalesce(sum(q), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(v), 0) AS DECIMAL(38, 2)) AS usd_amount
FROM ov GROUP BY 1
