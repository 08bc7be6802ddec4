-- uses: lines, feed_lines
WITH stored AS (
    SELECT *, regexp_matches(stock_code, '^([0-9]|DCGS|gift|$)') AS is_goods
    FROM (SELECT 'uci' AS source, invoice_no, stock_code, quantity, full_date, revenue, country,
                 customer_id, is_return
          FROM lines
          UNION ALL
          SELECT 'marketplace', invoice_no, stock_code, quantity, full_date, revenue, country,
                 coalesce(nullif(nullif(customer_id, ''), '0'), 'UNKNOWN'), is_return
          FROM feed_lines)
), sold AS (
    SELECT * FROM stored WHERE is_return = 0
), curve AS (
    SELECT [stock_code, source] AS product, sum(revenue) AS amount,
           100 * (sum(amount) OVER (ORDER BY amount DESC))::DOUBLE / nullif(sum(amount) OVER (), 0)
    FROM sold WHERE is_goods GROUP BY 1
), accounts AS (
    SELECT sum(revenue) AS monetary,
           [ntile(5) OVER (ORDER BY max(full_date) DESC, customer_id),
            ntile(5) OVER (ORDER BY count(DISTINCT invoice_no) DESC, customer_id),
            ntile(5) OVER (ORDER BY sum(revenue) DESC, customer_id)]::VARCHAR[] AS scores
    FROM sold WHERE customer_id <> 'UNKNOWN' GROUP BY customer_id
), results (analysis, row_key, amount, measure) AS (
    SELECT 'pareto_curve', * FROM curve
    UNION ALL
    (SELECT 'pareto_top_products', * FROM curve ORDER BY amount DESC, product LIMIT 50)
    UNION ALL
    (SELECT 'country_revenue_share', [country], sum(revenue), count(DISTINCT invoice_no)
     FROM sold GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 15)
    UNION ALL
    SELECT 'monthly_seasonality', [year(full_date), month(full_date)]::VARCHAR[], sum(revenue),
           count(DISTINCT invoice_no)
    FROM sold GROUP BY 2
    UNION ALL
    SELECT 'weekday_seasonality', [isodow(full_date)]::VARCHAR[], sum(revenue),
           count(DISTINCT invoice_no)
    FROM sold WHERE isodow(full_date) <= 5 GROUP BY 2
    UNION ALL
    (SELECT 'churn_risk', [customer_id, country], sum(revenue), count(DISTINCT invoice_no)
     FROM sold WHERE customer_id <> 'UNKNOWN' GROUP BY 2
     HAVING DATE '2011-12-09' - max(full_date) >= 60 AND sum(revenue) > 1000
     ORDER BY 3 DESC, 2 LIMIT 20)
    UNION ALL
    (SELECT 'product_return_rates', [stock_code, source], sum(revenue) FILTER (is_return = 0),
            round(sum(abs(quantity::BIGINT) * is_return) * 100000
                  // sum(quantity) FILTER (is_return = 0) * 0.001, 2) AS rate
     FROM stored WHERE is_goods GROUP BY 2
     HAVING CASE WHEN sum(quantity) FILTER (is_return = 0) >= 100 THEN rate > 0 END
     ORDER BY 4 DESC, 2 LIMIT 15)
    UNION ALL
    SELECT 'rfm_grid', scores, round((sum(monetary) * 1000)::HUGEINT // count(*) * 0.001, 2), count(*)
    FROM accounts GROUP BY 2
)
SELECT analysis, row_key, amount::DECIMAL(22, 2) AS amount, measure::DOUBLE AS measure FROM results
