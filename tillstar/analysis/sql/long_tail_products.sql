-- uses: sales, product_standings
SELECT stock_code, p.revenue, revenue_rank,
       count(DISTINCT nullif(customer_id, 'UNKNOWN')) AS known_customers,
       (DATE '2011-12-09' - max(full_date))::INT AS days_since_last_sale
FROM (SELECT *, rank() OVER (ORDER BY revenue DESC) AS revenue_rank FROM product_standings) p
JOIN sales USING (stock_code)
WHERE total = 0 OR 5 * cumulative * sign(total) > 4 * abs(total)
GROUP BY ALL
