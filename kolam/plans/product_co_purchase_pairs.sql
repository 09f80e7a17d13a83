-- Product pairs bought together in at least 5 baskets, with support and lift.
WITH b AS (SELECT DISTINCT order_number, product_id FROM order_lines WHERE product_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_number) AS n FROM b),
c AS (SELECT product_id, count(*) AS k FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
      FROM b x JOIN b y ON x.order_number = y.order_number AND x.product_id < y.product_id
      GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT p.product_a, p.product_b, p.orders, ca.k AS orders_a, cb.k AS orders_b,
       p.orders * n.n / (ca.k * cb.k) AS lift
FROM p JOIN c ca ON ca.product_id = p.product_a JOIN c cb ON cb.product_id = p.product_b, n
