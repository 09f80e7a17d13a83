-- Lines, units and value per product and order month.
SELECT l.product_id, CAST(strftime(o.date, '%Y%m') AS INTEGER) AS month, count(*) AS lines,
       CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(l.quantity * l.usd_amount), 0) AS DECIMAL(38, 2)) AS usd_amount
FROM order_lines l JOIN customer_orders o USING (order_number)
WHERE o.date IS NOT NULL AND l.product_id IS NOT NULL GROUP BY 1, 2
