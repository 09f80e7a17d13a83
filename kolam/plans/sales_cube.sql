-- Sales by period and category with all subtotals.
SELECT year(o.date)::INT AS year, quarter(o.date)::INT AS quarter_of_year, month(o.date)::INT AS month,
       grouping(p.category) = 1 AS all_categories, p.category, count(DISTINCT o.order_number) AS orders,
       coalesce(sum(l.quantity), 0)::BIGINT AS quantity, coalesce(sum(l.quantity * l.usd_amount), 0)::DECIMAL(38, 2) AS usd_amount
FROM order_lines l JOIN customer_orders o USING (order_number) LEFT JOIN products p ON p.id = l.product_id
WHERE o.date IS NOT NULL
GROUP BY GROUPING SETS ((), (p.category), (year(o.date)), (year(o.date), p.category),
    (year(o.date), quarter(o.date)), (year(o.date), quarter(o.date), p.category),
    (year(o.date), quarter(o.date), month(o.date)), (year(o.date), quarter(o.date), month(o.date), p.category))
