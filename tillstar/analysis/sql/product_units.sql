-- Units sold and returned, and sale revenue, of the codes with at least 100 units sold.
-- uses: lines
SELECT stock_code, sum(quantity) FILTER (is_return = 0)::BIGINT AS units_sold,
       sum(abs(quantity::BIGINT) * is_return)::BIGINT AS units_returned,
       sum(revenue) FILTER (is_return = 0)::DECIMAL(22, 2) AS gross_revenue
FROM lines
GROUP BY stock_code
HAVING units_sold >= 100
