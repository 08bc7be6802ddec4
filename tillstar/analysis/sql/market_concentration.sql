-- uses: sales
SELECT *, 100 * total_revenue::DOUBLE / nullif(sum(total_revenue) OVER (), 0) AS revenue_pct,
       total_revenue::DOUBLE / unique_customers AS revenue_per_customer
FROM (SELECT if(country = 'Aldermark', 'home', 'international') AS market,
             count(DISTINCT country) AS countries, count(DISTINCT customer_id) AS unique_customers,
             sum(revenue)::DECIMAL(22, 2) AS total_revenue
      FROM sales GROUP BY market)
