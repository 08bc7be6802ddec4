-- uses: operational_lines
SELECT full_date, count(DISTINCT invoice_no) AS total_orders,
       sum(quantity)::BIGINT AS total_units_sold, sum(revenue)::DECIMAL(22, 2) AS total_revenue,
       min(batch) AS first_batch, max(batch) AS last_batch
FROM operational_lines
WHERE is_return = 0
GROUP BY full_date
