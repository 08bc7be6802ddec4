-- uses: lines, build_dim_product
SELECT stock_code, p.description, count(*) FILTER (is_return = 0) AS sales_count,
       count(*) FILTER (is_return = 1) AS return_count,
       round(100000 * return_count // count(*) * 0.001, 2)::DECIMAL(5, 2) AS return_rate_pct
FROM lines JOIN build_dim_product p USING (stock_code)
GROUP BY stock_code, p.description
