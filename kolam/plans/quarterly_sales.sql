-- Orders, weekend orders and value per calendar year and quarter.
WITH ov AS (SELECT o.order_number, o.date, t.v FROM customer_orders o LEFT JOIN (
  SELECT order_number, sum(quantity * usd_amount) AS v FROM order_lines GROUP BY order_number) t
  USING (order_number) WHERE o.date IS NOT NULL)
SELECT CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter_of_year,
       count(*) AS orders, CAST(sum(CASE WHEN isodow(date) IN (6, 7) THEN 1 ELSE 0 END) AS BIGINT) AS weekend_orders,
       CAST(coalesce(sum(v), 0) AS DECIMAL(38, 2)) AS usd_amount
FROM ov GROUP BY 1, 2
