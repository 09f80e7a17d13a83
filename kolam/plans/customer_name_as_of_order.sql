-- Each order with the customer name valid at 00:00 UTC of its order date.
WITH e AS (SELECT DISTINCT change_id, customer_id, op, name, changed_at FROM customer_updates WHERE op IN ('I', 'U', 'D')),
p AS (SELECT *, lag(op) OVER w AS prev_op, lag(name) OVER w AS prev_name FROM e
      WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at, change_id)),
b AS (SELECT *,
        op IN ('I', 'U') AND (NOT coalesce(prev_op IN ('I', 'U'), false) OR name IS DISTINCT FROM prev_name) AS opens,
        op = 'D' AND coalesce(prev_op IN ('I', 'U'), false) AS closes FROM p),
v AS (SELECT *, lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at, change_id) AS valid_to
      FROM b WHERE opens OR closes),
h AS (SELECT customer_id, name, changed_at AS valid_from, valid_to FROM v
      WHERE opens AND (valid_to IS NULL OR valid_to <> changed_at))
SELECT o.order_number, o.customer_id, h.name AS name_at_order, h.customer_id IS NOT NULL AS matched
FROM customer_orders o LEFT JOIN h ON h.customer_id = o.customer_id
  AND h.valid_from <= (CAST(o.date AS TIMESTAMP) AT TIME ZONE 'UTC') AND (h.valid_to IS NULL OR (CAST(o.date AS TIMESTAMP) AT TIME ZONE 'UTC') < h.valid_to)
