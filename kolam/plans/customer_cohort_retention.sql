-- Active customers per first-order cohort month and months since.
WITH a AS (SELECT DISTINCT customer_id, year(date) * 12 + month(date) - 1 AS m FROM customer_orders
           WHERE customer_id IS NOT NULL AND date IS NOT NULL),
c AS (SELECT customer_id, min(m) AS cm FROM a GROUP BY customer_id),
s AS (SELECT cm, count(*) AS cohort_size FROM c GROUP BY cm)
SELECT CAST((c.cm // 12) * 100 + c.cm % 12 + 1 AS INTEGER) AS cohort_month, CAST(a.m - c.cm AS INTEGER) AS months_since,
       count(*) AS active, any_value(s.cohort_size) AS cohort_size
FROM a JOIN c USING (customer_id) JOIN s USING (cm) GROUP BY c.cm, a.m - c.cm
