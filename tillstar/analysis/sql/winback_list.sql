-- uses: sales, rfm_metrics
WITH favourites AS (
    SELECT customer_id, stock_code AS top_code
    FROM sales
    WHERE NOT internal
    GROUP BY customer_id, stock_code
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(revenue) DESC, stock_code) = 1
)
SELECT customer_id, row_number() OVER (ORDER BY monetary DESC, customer_id) AS priority, segment,
       monetary AS total_revenue, recency_days AS days_silent, top_code
FROM rfm_metrics LEFT JOIN favourites USING (customer_id)
WHERE monetary > 1000 AND recency_days >= 60
