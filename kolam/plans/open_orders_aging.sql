-- Open orders of the fact by age on 2024-12-31, with the value they hold.
WITH f AS (SELECT o.order_number, o.date, i.date AS idate, p.date AS pdate FROM customer_orders o
  LEFT JOIN invoices i ON i.order_number = o.order_number LEFT JOIN payments p ON p.invoice_number = i.invoice_number),
open AS (SELECT DISTINCT order_number, date FROM f WHERE idate IS NULL OR pdate IS NULL),
v AS (SELECT order_number, sum(quantity * usd_amount) AS v FROM order_lines GROUP BY order_number),
a AS (SELECT open.order_number, DATE '2024-12-31' - open.date AS age, coalesce(v.v, 0) AS v FROM open LEFT JOIN v USING (order_number))
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60'
            WHEN age <= 90 THEN '61-90' WHEN age <= 180 THEN '91-180' ELSE '>180' END AS bucket,
       count(*) AS orders, CAST(sum(v) AS DECIMAL(38, 2)) AS usd_amount
FROM a GROUP BY 1
