-- uses: sales, build_dim_customer
SELECT year, quarter(full_date)::INT AS quarter, segment, count(DISTINCT invoice_no) AS total_orders,
       count(DISTINCT stock_code) AS products, sum(revenue)::DECIMAL(22, 2) AS total_revenue
FROM sales s JOIN build_dim_customer USING (customer_id)
WHERE NOT internal AND s.country <> 'Aldermark'
GROUP BY ALL
