-- How promptly each customer pays its invoices.
WITH fp AS (SELECT invoice_number, min(date) AS fp FROM payments WHERE date IS NOT NULL GROUP BY invoice_number),
i AS (SELECT o.customer_id, fp.fp - i.date AS d FROM invoices i JOIN customer_orders o USING (order_number)
      LEFT JOIN fp USING (invoice_number) WHERE i.date IS NOT NULL AND o.customer_id IS NOT NULL)
SELECT customer_id, count(*) AS invoices, count(d) AS paid, avg(d) AS avg_days_to_pay,
       CASE WHEN count(d) = 0 THEN NULL ELSE sum(CASE WHEN d > 30 THEN 1 ELSE 0 END) / count(d) END AS late_share
FROM i GROUP BY customer_id
