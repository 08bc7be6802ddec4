-- The load time is the time at which the statement runs, so it cannot be compared.
-- uses: lines, build_dim_product, build_dim_customer, build_dim_geography
SELECT row_number() OVER (ORDER BY row_id) AS sale_id, row_id,
       strftime(full_date, '%Y%m%d')::INT AS date_key, product_key, customer_key, geography_key,
       invoice_no, quantity, round(price4, 2)::DECIMAL(10, 2) AS unit_price,
       revenue AS total_revenue, is_return, source, now() AS loaded_at
FROM lines
JOIN build_dim_geography USING (country)
JOIN build_dim_product USING (stock_code)
JOIN build_dim_customer USING (customer_id)
