-- uses: operational_lines
SELECT customer_id, if(avg(quantity) FILTER (is_return = 0) > 100, 'B2B', 'B2C') AS segment,
       arg_min(country, id) AS country, min(full_date) AS first_order_date,
       max(full_date) FILTER (is_return = 0) AS last_order_date,
       count(DISTINCT invoice_no) FILTER (is_return = 0) AS frequency,
       sum(revenue * (1 - is_return))::DECIMAL(22, 2) AS monetary
FROM operational_lines
WHERE customer_id <> 'UNKNOWN'
GROUP BY customer_id
