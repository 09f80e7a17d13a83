-- Payments per invoice-to-payment lag and the cumulative share.
WITH l AS (SELECT CAST(p.date - i.date AS INTEGER) AS lag_days FROM payments p JOIN invoices i USING (invoice_number)
           WHERE p.date IS NOT NULL AND i.date IS NOT NULL),
h AS (SELECT lag_days, count(*) AS payments FROM l GROUP BY lag_days)
SELECT lag_days, payments, sum(payments) OVER (ORDER BY lag_days) / sum(payments) OVER () AS cumulative_share FROM h
