-- uses: channel_lines, newest_catalog_entries
SELECT *, 100 * total_revenue::DOUBLE
          / nullif(sum(total_revenue) OVER (PARTITION BY source, year, month), 0) AS revenue_pct
FROM (SELECT source, year(full_date)::INT AS year, month(full_date)::INT AS month,
             coalesce(category, 'Uncategorised') AS category, sum(quantity)::BIGINT AS total_units,
             sum(revenue)::DECIMAL(22, 2) AS total_revenue
      FROM channel_lines LEFT JOIN newest_catalog_entries USING (stock_code)
      WHERE is_return = 0
      GROUP BY ALL)
