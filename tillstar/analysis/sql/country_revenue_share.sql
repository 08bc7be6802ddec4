-- uses: sales
SELECT *, round((total_revenue * 10000000)::HUGEINT
                // nullif((sum(total_revenue) OVER () * 100)::HUGEINT, 0) * 0.001, 2)::DECIMAL(22, 2)
              AS revenue_pct
FROM (SELECT country, count(DISTINCT customer_id) AS unique_customers,
             count(DISTINCT invoice_no) AS total_orders, sum(revenue)::DECIMAL(22, 2) AS total_revenue
      FROM sales GROUP BY country)
ORDER BY total_revenue DESC, country
LIMIT 15
