-- Customers with several history versions, and whether the names differ only cosmetically.
WITH e AS (SELECT DISTINCT change_id, customer_id, op, name, changed_at FROM customer_updates WHERE op IN ('I', 'U', 'D')),
p AS (SELECT *, lag(op) OVER w AS prev_op, lag(name) OVER w AS prev_name FROM e
      WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at, change_id)),
b AS (SELECT *,
        op IN ('I', 'U') AND (NOT coalesce(prev_op IN ('I', 'U'), false) OR name IS DISTINCT FROM prev_name) AS opens,
        op = 'D' AND coalesce(prev_op IN ('I', 'U'), false) AS closes FROM p),
v AS (SELECT *, lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at, change_id) AS valid_to
      FROM b WHERE opens OR closes),
h AS (SELECT customer_id, trim(regexp_replace(lower(name), '[^\p{L}\p{N}]+', ' ', 'g')) AS k
      FROM v WHERE opens AND (valid_to IS NULL OR valid_to <> changed_at))
SELECT customer_id, count(*) AS versions, count(DISTINCT k) AS distinct_keys, count(DISTINCT k) <= 1 AS cosmetic_only
FROM h GROUP BY customer_id HAVING count(*) >= 2
