-- One row per change, numbered in change order per customer, flagging late arrivals.
WITH d AS (SELECT DISTINCT * FROM customer_updates)
SELECT change_id, customer_id, op, name, changed_at, received_at,
  CAST(row_number() OVER (PARTITION BY customer_id ORDER BY changed_at, change_id) AS INTEGER) AS seq,
  coalesce(min(received_at) OVER (PARTITION BY customer_id ORDER BY changed_at, change_id
           ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) < received_at, false) AS arrived_late
FROM d
