-- uses: sales
SELECT customer_id, if(avg(quantity) > 100, 'B2B', 'B2C') AS segment,
       (DATE '2011-12-09' - max(full_date))::INT AS recency_days,
       count(DISTINCT invoice_no) AS frequency, sum(revenue)::DECIMAL(22, 2) AS monetary
FROM sales
WHERE customer_id <> 'UNKNOWN'
GROUP BY customer_id
