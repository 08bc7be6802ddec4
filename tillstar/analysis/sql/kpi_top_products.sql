-- uses: sales, build_dim_product
SELECT stock_code, p.description, category, sum(quantity)::BIGINT AS total_units_sold,
       sum(revenue)::DECIMAL(22, 2) AS total_revenue, count(DISTINCT invoice_no) AS total_orders
FROM sales JOIN build_dim_product p USING (stock_code)
GROUP BY ALL
ORDER BY total_revenue DESC, stock_code
