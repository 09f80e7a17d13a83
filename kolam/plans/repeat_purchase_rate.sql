-- Share of customers ordering on two or more dates, by first order year.
WITH c AS (SELECT customer_id, min(date) AS f, max(date) AS l FROM customer_orders
           WHERE customer_id IS NOT NULL AND date IS NOT NULL GROUP BY customer_id)
SELECT CAST(year(f) AS INTEGER) AS first_year, count(*) AS customers,
       CAST(sum(CASE WHEN l > f THEN 1 ELSE 0 END) AS BIGINT) AS repeaters,
       sum(CASE WHEN l > f THEN 1 ELSE 0 END) / count(*) AS repeat_share
FROM c GROUP BY 1
