-- Quantity and value per product from all order lines, with the product name.
SELECT l.product_id, p.name AS product_name, count(*) AS line_count,
       CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS total_quantity,
       CAST(coalesce(sum(l.quantity * l.usd_amount), 0) AS DECIMAL(38, 2)) AS total_usd_amount
FROM order_lines l LEFT JOIN products p ON p.id = l.product_id
GROUP BY l.product_id, p.name
