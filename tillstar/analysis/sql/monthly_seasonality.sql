-- uses: sales
SELECT year, month, monthname(full_date) AS month_name, count(DISTINCT invoice_no) AS total_orders,
       sum(revenue)::DECIMAL(22, 2) AS total_revenue
FROM sales
GROUP BY ALL
ORDER BY year, month
