-- uses: lines, build_dim_customer
SELECT (3 - bit_count(grouping(year, l.country, segment)))::INT AS depth, year, l.country, segment,
       sum(revenue * (1 - is_return))::DECIMAL(22, 2) AS gross_revenue,
       sum(revenue * is_return)::DECIMAL(22, 2) AS returned_revenue,
       sum(revenue)::DECIMAL(22, 2) AS net_revenue,
       count(DISTINCT invoice_no) FILTER (is_return = 0) AS total_orders
FROM lines l JOIN build_dim_customer USING (customer_id)
GROUP BY ROLLUP (year, l.country, segment)
HAVING count(*) > 0
