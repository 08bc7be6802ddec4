-- Each sold product's revenue, with the running and the grand total.
-- uses: sales, build_dim_product
SELECT *, sum(revenue) OVER (ORDER BY revenue DESC) AS cumulative, sum(revenue) OVER () AS total
FROM (SELECT stock_code, p.description, sum(revenue)::DECIMAL(22, 2) AS revenue
      FROM sales JOIN build_dim_product p USING (stock_code)
      WHERE NOT internal
      GROUP BY ALL)
