-- Orders per month of their date, open or closed, with their value from order lines.
WITH doc AS (SELECT o.order_number, count(*) AS n, bool_or(i.date IS NULL OR p.date IS NULL) AS open
             FROM customer_orders o LEFT JOIN invoices i USING (order_number) LEFT JOIN payments p USING (invoice_number) GROUP BY 1),
val AS (SELECT order_number, sum(quantity * usd_amount) AS v FROM order_lines GROUP BY 1)
SELECT CAST(year(o.date) * 100 + month(o.date) AS INT) AS order_month, CAST(sum(n) AS BIGINT) AS fact_rows,
       count(*) FILTER (open) AS open_orders, count(*) FILTER (NOT open) AS closed_orders,
       CAST(coalesce(sum(v) FILTER (open), 0) AS DECIMAL(38, 2)) AS open_usd_amount,
       CAST(coalesce(sum(v) FILTER (NOT open), 0) AS DECIMAL(38, 2)) AS closed_usd_amount
FROM customer_orders o JOIN doc USING (order_number) LEFT JOIN val USING (order_number) GROUP BY 1
