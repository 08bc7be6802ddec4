-- uses: lines, sales
SELECT unnest(['vw_daily_revenue', 'vw_top_products', 'vw_revenue_by_country', 'vw_monthly_trend'])
           AS view_name,
       unnest([count(DISTINCT full_date), count(DISTINCT stock_code), count(DISTINCT (country, year)),
               count(DISTINCT (year, month))]) AS row_count,
       sum(revenue)::DECIMAL(22, 2) AS total_revenue
FROM sales
UNION ALL SELECT 'vw_return_rate', count(DISTINCT stock_code), NULL FROM lines
