-- uses: sales
SELECT year, month, monthname(full_date) AS month_name,
       sum(revenue)::DECIMAL(22, 2) AS total_revenue, sum(quantity)::BIGINT AS total_units
FROM sales
GROUP BY ALL
ORDER BY year, month
