-- Recency, frequency and monetary scores, 5 best.
WITH ov AS (SELECT o.customer_id, o.date, coalesce(t.v, 0) AS v FROM customer_orders o LEFT JOIN (
  SELECT order_number, sum(quantity * usd_amount) AS v FROM order_lines GROUP BY order_number) t USING (order_number)
  WHERE o.customer_id IS NOT NULL AND o.date IS NOT NULL),
f AS (SELECT customer_id, CAST(DATE '2024-12-31' - max(date) AS INTEGER) AS recency_days, count(*) AS frequency,
             CAST(sum(v) AS DECIMAL(38, 2)) AS monetary FROM ov GROUP BY customer_id),
n AS (SELECT count(*) AS n FROM f)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY recency_days DESC, customer_id) - 1) / n) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY frequency, customer_id) - 1) / n) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY monetary, customer_id) - 1) / n) AS INTEGER) AS m_score
FROM f, n
