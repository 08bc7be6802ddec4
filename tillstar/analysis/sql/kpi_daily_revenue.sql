-- uses: channel_lines
SELECT full_date, year(full_date)::INT AS year, month(full_date)::INT AS month, source,
       count(DISTINCT invoice_no) AS total_orders, sum(quantity)::BIGINT AS total_units_sold,
       sum(revenue)::DECIMAL(22, 2) AS total_revenue
FROM channel_lines
WHERE is_return = 0
GROUP BY ALL
