-- What each order sold of each product, to the version of the customer valid at 00:00 UTC of its date.
WITH history AS ({dim_customer_scd2}),
sold AS (
  SELECT order_number, p.id AS product_id, CAST(ifnull(sum(quantity), 0) AS BIGINT) AS quantity,
         CAST(ifnull(sum(quantity * usd_amount), 0) AS DECIMAL(38, 2)) AS usd_amount
  FROM order_lines l LEFT JOIN products p ON p.id = l.product_id GROUP BY ALL),
headers AS (
  SELECT o.order_number, o.date, h.customer_sk, h.valid_from, h.customer_id, c.id AS known
  FROM customer_orders o LEFT JOIN customers c ON c.id = o.customer_id
  LEFT JOIN history h ON h.customer_id = o.customer_id AND h.valid_from <= (CAST(o.date AS TIMESTAMP) AT TIME ZONE 'UTC')
    AND (h.valid_to IS NULL OR (CAST(o.date AS TIMESTAMP) AT TIME ZONE 'UTC') < h.valid_to))
SELECT order_number, product_id, CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_id, coalesce(customer_id, known) AS customer_id,
       valid_from AS customer_valid_from, coalesce(customer_sk, sha256('base:' || known)) AS customer_sk, quantity, usd_amount
FROM sold JOIN headers USING (order_number)
