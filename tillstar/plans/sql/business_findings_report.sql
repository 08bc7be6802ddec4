-- uses: pareto_summary, country_revenue_share, monthly_seasonality, weekday_seasonality
-- uses: churn_risk, product_return_rates, rfm_scores
SELECT total_revenue AS product_revenue, core_products,
       (SELECT first(country ORDER BY total_revenue DESC, country) FROM country_revenue_share)
           AS top_country,
       (SELECT first(printf('%04d-%02d', year, month) ORDER BY total_revenue DESC, year, month)
        FROM monthly_seasonality) AS peak_month,
       (SELECT first(day_name ORDER BY total_orders DESC, day_of_week) FROM weekday_seasonality)
           AS peak_weekday,
       (SELECT count(*) FROM churn_risk) AS churn_rows,
       (SELECT coalesce(sum(total_revenue), 0)::DECIMAL(22, 2) FROM churn_risk) AS churn_revenue,
       (SELECT first(stock_code ORDER BY return_rate_pct DESC, stock_code) FROM product_return_rates)
           AS worst_return_code,
       (SELECT count(*) FROM rfm_scores WHERE customer_segment = 'Lost') AS lost_customers
FROM pareto_summary
