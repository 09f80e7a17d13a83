-- Outstanding invoices on 2024-12-31 by age bucket.
WITH o AS (SELECT i.*, DATE '2024-12-31' - i.date AS age FROM invoices i WHERE i.date <= DATE '2024-12-31'
           AND invoice_number NOT IN (SELECT invoice_number FROM payments WHERE date <= DATE '2024-12-31'))
SELECT CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90'
            WHEN age <= 180 THEN '91-180' ELSE '>180' END AS bucket,
       count(*) AS invoices, count(DISTINCT co.customer_id) AS customers
FROM o LEFT JOIN customer_orders co USING (order_number) GROUP BY 1
