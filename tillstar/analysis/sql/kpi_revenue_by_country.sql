-- uses: sales
SELECT country, NULL::VARCHAR AS region, year, sum(revenue)::DECIMAL(22, 2) AS total_revenue,
       count(DISTINCT customer_id) AS unique_customers, count(DISTINCT invoice_no) AS total_orders
FROM sales
GROUP BY country, year
