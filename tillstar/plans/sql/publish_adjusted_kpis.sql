-- uses: lines, match_reversals
WITH counted AS (
    SELECT * FROM lines
    WHERE row_id NOT IN (SELECT unnest([sale_row_id, return_row_id])
                         FROM match_reversals WHERE amount >= 1000)
), sold AS (
    SELECT * FROM counted WHERE is_return = 0
), figures (view_name, period, member, revenue, units, orders, customers, rate, share) AS (
    SELECT 'vw_daily_revenue', strftime(full_date, '%Y-%m-%d'), 'all', sum(revenue), sum(quantity),
           count(DISTINCT invoice_no), NULL, NULL, NULL
    FROM sold GROUP BY 2
    UNION ALL
    SELECT 'vw_top_products', 'all', stock_code, sum(revenue), sum(quantity),
           count(DISTINCT invoice_no), NULL, NULL, NULL
    FROM sold GROUP BY 3
    UNION ALL
    SELECT 'vw_revenue_by_country', strftime(full_date, '%Y'), country, sum(revenue), NULL,
           count(DISTINCT invoice_no), count(DISTINCT customer_id), NULL, NULL
    FROM sold GROUP BY 2, 3
    UNION ALL
    SELECT 'vw_return_rate', 'all', stock_code, NULL, NULL, NULL, NULL,
           round(100000 * sum(is_return)::BIGINT // count(*) * 0.001, 2), NULL
    FROM counted GROUP BY 3
    UNION ALL
    SELECT 'vw_monthly_trend', strftime(full_date, '%Y-%m'), 'all', sum(revenue), sum(quantity),
           NULL, NULL, NULL, NULL
    FROM sold GROUP BY 2
    UNION ALL
    SELECT 'pareto_curve', 'all', stock_code, sum(revenue), NULL, NULL, NULL, NULL,
           100 * (sum(sum(revenue)) OVER (ORDER BY sum(revenue) DESC))::DOUBLE
               / nullif(sum(sum(revenue)) OVER (), 0)
    FROM sold WHERE NOT internal GROUP BY 3
)
SELECT view_name, period, member, revenue::DECIMAL(22, 2) AS total_revenue,
       units::BIGINT AS total_units, orders AS total_orders, customers AS unique_customers,
       rate::DECIMAL(5, 2) AS return_rate_pct, share::DOUBLE AS cumulative_pct
FROM figures
