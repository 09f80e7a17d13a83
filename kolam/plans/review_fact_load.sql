-- Reviews with the keys that exist, and whether the customer bought the product with that order.
WITH r AS (SELECT *, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day FROM ({review_json_parse}))
SELECT r.record_id, CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_id, o.order_number, p.id AS product_id, c.id AS customer_id, r.rating,
       ifnull(o.customer_id = r.customer_id, false) AND EXISTS (
         SELECT 1 FROM order_lines l WHERE l.order_number = r.order_number AND l.product_id = r.product_id) AS verified,
       CAST(day - o.date AS INTEGER) AS days_after_order
FROM r LEFT JOIN customer_orders o ON o.order_number = r.order_number LEFT JOIN products p ON p.id = r.product_id LEFT JOIN customers c ON c.id = r.customer_id
