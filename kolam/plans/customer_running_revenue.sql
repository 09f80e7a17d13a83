-- Each customer's cumulative spend, order by order.
WITH ov AS (SELECT o.order_number, o.customer_id, o.date, CAST(coalesce(t.v, 0) AS DECIMAL(38, 2)) AS v
  FROM customer_orders o LEFT JOIN (SELECT order_number, sum(quantity * usd_amount) AS v FROM order_lines
  GROUP BY order_number) t USING (order_number) WHERE o.customer_id IS NOT NULL AND o.date IS NOT NULL)
SELECT order_number, customer_id, date,
       CAST(row_number() OVER w AS INTEGER) AS order_seq, v AS order_value,
       CAST(sum(v) OVER w AS DECIMAL(38, 2)) AS cumulative_value
FROM ov WINDOW w AS (PARTITION BY customer_id ORDER BY date, order_number COLLATE "C"
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
