-- What four daily loads, the last of them repeated, change in each warehouse table.
WITH s1 AS ({fact_order_snapshot until 2023-12-31}), s2 AS ({fact_order_snapshot until 2024-06-30}), s3 AS ({fact_order_snapshot until 2024-12-31}),
c1 AS (SELECT order_number FROM s1 GROUP BY ALL HAVING bool_and(invoice_date_id IS NOT NULL AND payment_date_id IS NOT NULL)),
f2 AS (SELECT * FROM s1 SEMI JOIN c1 USING (order_number) UNION ALL SELECT * FROM s2 ANTI JOIN c1 USING (order_number)),
c2 AS (SELECT order_number FROM f2 GROUP BY ALL HAVING bool_and(invoice_date_id IS NOT NULL AND payment_date_id IS NOT NULL)),
f3 AS (SELECT * FROM f2 SEMI JOIN c2 USING (order_number) UNION ALL SELECT * FROM s3 ANTI JOIN c2 USING (order_number)),
fact AS (
  SELECT 1 AS run, (SELECT count(*) FROM s1) AS added, 0 AS removed, (SELECT count(*) FROM s1) AS total
  UNION ALL SELECT 2, (SELECT count(*) FROM (FROM f2 EXCEPT ALL FROM s1)), (SELECT count(*) FROM (FROM s1 EXCEPT ALL FROM f2)), (SELECT count(*) FROM f2)
  UNION ALL SELECT 3, (SELECT count(*) FROM (FROM f3 EXCEPT ALL FROM f2)), (SELECT count(*) FROM (FROM f2 EXCEPT ALL FROM f3)), (SELECT count(*) FROM f3)
  UNION ALL SELECT 4, 0, 0, (SELECT count(*) FROM f3))
SELECT run, 'fact_order_accumulating' AS table_name, added AS rows_added, removed AS rows_removed, total AS total_rows FROM fact
UNION ALL SELECT run, 'dim_customer', if(run = 1, n, 0), 0, n FROM range(1, 5) t(run), (SELECT count(*) AS n FROM customers)
UNION ALL SELECT run, 'dim_date', [365, 366, 0, 0][run], 0, [365, 731, 731, 731][run] FROM range(1, 5) t(run)
