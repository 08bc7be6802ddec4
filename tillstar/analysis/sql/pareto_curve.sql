-- uses: product_standings
SELECT stock_code, description, revenue,
       100 * cumulative::DOUBLE / nullif(total, 0) AS cumulative_pct
FROM product_standings
ORDER BY revenue DESC, stock_code
