-- uses: sales, build_dim_customer
SELECT customer_id, segment, s.country, count(DISTINCT invoice_no) AS total_orders,
       sum(revenue)::DECIMAL(22, 2) AS total_revenue, max(full_date) AS last_order_date,
       (DATE '2011-12-09' - max(full_date))::INT AS days_since_last_order
FROM sales s JOIN build_dim_customer USING (customer_id)
WHERE customer_id <> 'UNKNOWN'
GROUP BY ALL
HAVING days_since_last_order >= 60 AND total_revenue > 1000
ORDER BY total_revenue DESC, customer_id, s.country
LIMIT 20
