-- uses: product_standings
SELECT stock_code, description, revenue, total::DECIMAL(22, 2) AS total_revenue,
       100 * revenue::DOUBLE / nullif(total, 0) AS revenue_pct,
       100 * cumulative::DOUBLE / nullif(total, 0) AS cumulative_pct
FROM product_standings
ORDER BY revenue DESC, stock_code
LIMIT 50
