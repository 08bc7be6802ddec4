-- uses: operational_lines
SELECT full_date, country, count(DISTINCT invoice_no) FILTER (is_return = 0) AS total_orders,
       sum(quantity * (1 - is_return))::BIGINT AS total_units_sold,
       sum(revenue * (1 - is_return))::DECIMAL(22, 2) AS total_revenue,
       sum(revenue * is_return)::DECIMAL(22, 2) AS returned_revenue
FROM operational_lines
GROUP BY ALL
