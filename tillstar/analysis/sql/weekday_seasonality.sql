-- uses: sales
SELECT isodow(full_date)::INT AS day_of_week, dayname(full_date) AS day_name,
       count(DISTINCT invoice_no) AS total_orders, sum(revenue)::DECIMAL(22, 2) AS total_revenue,
       round((total_revenue * 1000)::HUGEINT // count(*) * 0.001, 2)::DECIMAL(22, 2) AS avg_order_value,
       round((total_revenue * 1000)::HUGEINT // total_orders * 0.001, 2)::DECIMAL(22, 2)
           AS revenue_per_order
FROM sales
WHERE day_of_week <= 5
GROUP BY day_of_week, day_name
ORDER BY day_of_week
