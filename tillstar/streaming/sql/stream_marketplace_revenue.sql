-- uses: feed_lines
SELECT full_date, coalesce(category, 'Uncategorised') AS category, count(*) AS sale_count,
       sum(quantity)::BIGINT AS total_units, sum(revenue)::DECIMAL(22, 2) AS total_revenue
FROM feed_lines
WHERE is_return = 0
GROUP BY ALL
