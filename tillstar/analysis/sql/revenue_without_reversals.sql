-- uses: sales, match_reversals
SELECT *, rank() OVER (ORDER BY gross_revenue DESC) AS gross_rank,
       rank() OVER (ORDER BY adjusted_revenue DESC) AS adjusted_rank
FROM (SELECT s.stock_code, sum(revenue)::DECIMAL(22, 2) AS gross_revenue,
             count(sale_row_id) AS excluded_sales,
             sum(if(sale_row_id IS NULL, revenue, 0))::DECIMAL(22, 2) AS adjusted_revenue
      FROM sales s LEFT JOIN match_reversals ON sale_row_id = row_id AND amount >= 1000
      GROUP BY s.stock_code)
