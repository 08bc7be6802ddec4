-- uses: product_units, build_dim_product
SELECT stock_code, description, units_sold, units_returned,
       round(units_returned::HUGEINT * 100000 // units_sold * 0.001, 2)::DECIMAL(22, 2)
           AS return_rate_pct,
       gross_revenue
FROM product_units JOIN build_dim_product USING (stock_code)
WHERE is_internal = 0 AND return_rate_pct > 0
ORDER BY return_rate_pct DESC, stock_code
LIMIT 15
