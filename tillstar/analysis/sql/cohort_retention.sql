-- uses: sales, build_dim_customer
WITH members AS (
    SELECT customer_id, date_trunc('month', first_order_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM build_dim_customer
    WHERE customer_id <> 'UNKNOWN'
)
SELECT cohort_month, date_diff('month', cohort_month, full_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       100 * active_customers / cohort_size AS retention_pct,
       sum(revenue)::DECIMAL(22, 2) AS total_revenue
FROM sales JOIN members USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
