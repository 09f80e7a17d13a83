-- Orders whose customer is NULL or unknown.
SELECT order_number, customer_id, date,
       CASE WHEN customer_id IS NULL THEN 'null_customer' ELSE 'unknown_customer' END AS reason
FROM customer_orders WHERE customer_id IS NULL OR customer_id NOT IN (SELECT id FROM customers)
