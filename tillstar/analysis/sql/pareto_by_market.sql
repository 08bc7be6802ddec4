-- uses: sales
SELECT *, rank() OVER downwards AS revenue_rank,
       100 * (sum(revenue) OVER downwards)::DOUBLE / nullif(sum(revenue) OVER market, 0) AS cumulative_pct
FROM (SELECT country, year, stock_code, sum(revenue)::DECIMAL(22, 2) AS revenue
      FROM sales WHERE NOT internal GROUP BY ALL)
WINDOW market AS (PARTITION BY country, year),
       downwards AS (PARTITION BY country, year ORDER BY revenue DESC)
QUALIFY sum(revenue) OVER market > 0
    AND 5 * sum(revenue) OVER downwards <= 4 * sum(revenue) OVER market
